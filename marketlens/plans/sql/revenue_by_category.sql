-- Top ten categories by item revenue of delivered orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT pr.product_category_name, count(DISTINCT i.order_id) AS total_orders,
             sum(i.price) AS total_revenue, sum(i.price * 100)::HUGEINT AS cents,
             count(i.price)::HUGEINT AS n
      FROM i JOIN products pr ON i.product_id = pr.product_id
             JOIN o ON i.order_id = o.order_id
      WHERE o.order_status = 'delivered'
      GROUP BY pr.product_category_name)
SELECT product_category_name, total_orders::BIGINT AS total_orders,
       total_revenue::DECIMAL(38,2) AS total_revenue,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_item_price
FROM g
ORDER BY total_revenue DESC, product_category_name NULLS LAST
LIMIT 10

-- Twenty products with the highest delivered item revenue.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT i.product_id, count(*) AS units, count(DISTINCT i.order_id) AS orders, sum(i.price) AS revenue
      FROM i JOIN o ON i.order_id = o.order_id WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT g.product_id, pr.product_category_name, units::BIGINT AS units, orders::BIGINT AS orders,
       revenue::DECIMAL(38,2) AS revenue
FROM g LEFT JOIN products pr ON g.product_id = pr.product_id
ORDER BY revenue DESC, g.product_id LIMIT 20

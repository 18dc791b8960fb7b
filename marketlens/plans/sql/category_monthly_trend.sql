-- Monthly delivered item revenue per category with growth.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT pr.product_category_name, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
             count(*) AS lines, sum(i.price) AS revenue
      FROM i JOIN products pr ON i.product_id = pr.product_id JOIN o ON i.order_id = o.order_id
      WHERE o.order_status = 'delivered' GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY product_category_name ORDER BY month) AS prev FROM g),
c AS (SELECT *, ((revenue - prev) * 100)::HUGEINT AS a, (prev * 100)::HUGEINT AS b FROM l)
SELECT product_category_name, month, lines::BIGINT AS lines, revenue::DECIMAL(38,2) AS revenue,
       prev::DECIMAL(38,2) AS prev_revenue, ((sign(a) * sign(b) * ((2 * abs(a) * 1000 + abs(b)) // (2 * abs(nullif(b, 0)))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS growth_percent
FROM c

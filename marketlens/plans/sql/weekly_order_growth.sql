-- Delivered orders and item revenue per Monday-based week, with growth.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
w AS (SELECT date_trunc('week', o.order_purchase_timestamp)::DATE AS week_start,
             count(DISTINCT o.order_id) AS orders, sum(i.price) AS revenue
      FROM o JOIN i ON o.order_id = i.order_id WHERE o.order_status = 'delivered' GROUP BY 1),
l AS (SELECT *, lag(revenue) OVER (ORDER BY week_start) AS prev FROM w),
c AS (SELECT *, ((revenue - prev) * 100)::HUGEINT AS a, (prev * 100)::HUGEINT AS b FROM l)
SELECT week_start, orders::BIGINT AS orders, revenue::DECIMAL(38,2) AS revenue, prev::DECIMAL(38,2) AS prev_revenue,
       ((sign(a) * sign(b) * ((2 * abs(a) * 1000 + abs(b)) // (2 * abs(nullif(b, 0)))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS growth_percent
FROM c ORDER BY week_start

-- Monthly delivered payment revenue per customer state with growth.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT DISTINCT * FROM payments),
g AS (SELECT c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
             count(DISTINCT o.order_id) AS orders, sum(p.payment_value) AS revenue
      FROM o JOIN customers c ON o.customer_id = c.customer_id JOIN p ON o.order_id = p.order_id
      WHERE o.order_status = 'delivered' GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY customer_state ORDER BY month) AS prev FROM g),
c AS (SELECT *, ((revenue - prev) * 100)::HUGEINT AS a, (prev * 100)::HUGEINT AS b FROM l)
SELECT customer_state, month, orders::BIGINT AS orders, revenue::DECIMAL(38,2) AS revenue,
       prev::DECIMAL(38,2) AS prev_revenue, ((sign(a) * sign(b) * ((2 * abs(a) * 1000 + abs(b)) // (2 * abs(nullif(b, 0)))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS growth_percent
FROM c

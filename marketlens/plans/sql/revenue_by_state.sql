-- Payment revenue of delivered orders per customer state.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT DISTINCT * FROM payments),
j AS (SELECT c.customer_state, o.order_id, p.payment_value
      FROM o JOIN customers c ON o.customer_id = c.customer_id
             JOIN p ON o.order_id = p.order_id
      WHERE o.order_status = 'delivered'),
g AS (SELECT customer_state, count(DISTINCT order_id) AS total_orders,
             sum(payment_value) AS total_revenue, sum(payment_value * 100)::HUGEINT AS cents,
             count(payment_value)::HUGEINT AS n
      FROM j GROUP BY customer_state)
SELECT customer_state, total_orders::BIGINT AS total_orders,
       total_revenue::DECIMAL(38,2) AS total_revenue,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_order_value
FROM g
ORDER BY total_revenue DESC, customer_state NULLS LAST

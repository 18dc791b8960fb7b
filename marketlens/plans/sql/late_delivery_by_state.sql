-- Ten states with the highest late share of delivered orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT c.customer_state, count(*)::HUGEINT AS total_orders,
             count(*) FILTER (WHERE o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS on_time,
             count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)::HUGEINT AS late
      FROM o JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
      GROUP BY c.customer_state),
r AS (SELECT customer_state, total_orders::BIGINT AS total_orders, on_time::BIGINT AS on_time, late::BIGINT AS late,
             (((20000 * late + total_orders) // (2 * total_orders))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS late_rate_percent
      FROM g)
SELECT * FROM r
ORDER BY late_rate_percent DESC, customer_state NULLS LAST
LIMIT 10

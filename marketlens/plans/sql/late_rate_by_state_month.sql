-- Monthly late-delivery rate per customer state.
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS month, count(*)::HUGEINT AS orders,
             count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)::HUGEINT AS late
      FROM o JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
        AND o.order_estimated_delivery_date IS NOT NULL
      GROUP BY 1, 2)
SELECT customer_state, month, orders::BIGINT AS orders, late::BIGINT AS late,
       (((20000 * late + orders) // (2 * orders))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS late_rate_percent
FROM g

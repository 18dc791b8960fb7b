-- On-time share of delivered orders by bands of seven promised days.
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT (floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 604800000000) * 7)::INT AS b, count(*)::HUGEINT AS n,
             count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date)::HUGEINT AS k,
             sum(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))::HUGEINT AS a
      FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL GROUP BY 1)
SELECT b AS promised_days_from, n::BIGINT AS orders, k::BIGINT AS on_time,
       (((20000 * k + n) // (2 * n))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS on_time_percent,
       ((sign(a) * ((20 * abs(a) + n * 86400000000) // (2 * n * 86400000000)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_actual_days
FROM g

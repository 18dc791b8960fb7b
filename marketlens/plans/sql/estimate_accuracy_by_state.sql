-- Promised versus actual delivery days per customer state.
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT c.customer_state, count(*) AS orders,
             sum(epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp))::HUGEINT AS p,
             sum(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))::HUGEINT AS a,
             sum(epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_delivered_customer_date))::HUGEINT AS m,
             count(*)::HUGEINT * 86400000000 AS dd
      FROM o JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
        AND o.order_estimated_delivery_date IS NOT NULL
      GROUP BY 1)
SELECT customer_state, orders::BIGINT AS orders,
       ((sign(p) * ((20 * abs(p) + dd) // (2 * dd)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_promised_days,
       ((sign(a) * ((20 * abs(a) + dd) // (2 * dd)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_actual_days,
       ((sign(m) * ((20 * abs(m) + dd) // (2 * dd)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_margin_days
FROM g

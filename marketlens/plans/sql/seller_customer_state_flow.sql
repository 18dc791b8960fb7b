-- Delivered item revenue and delivery days between seller and customer states.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT s.seller_state, c.customer_state, count(*) AS lines, sum(i.price) AS revenue,
             sum(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))::HUGEINT AS st,
             count(o.order_delivered_customer_date)::HUGEINT * 86400000000 AS dt
      FROM i JOIN sellers s ON i.seller_id = s.seller_id JOIN o ON i.order_id = o.order_id
             JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' GROUP BY 1, 2)
SELECT seller_state, customer_state, lines::BIGINT AS lines, revenue::DECIMAL(38,2) AS revenue,
       ((sign(st) * ((20 * abs(st) + dt) // (2 * nullif(dt, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_delivery_days
FROM g

-- Open orders at the midnight that ends each day.
WITH o AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day FROM o),
k AS (SELECT * FROM o WHERE order_status NOT IN ('canceled', 'unavailable')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL))
SELECT d.day, count(k.order_id) AS open_orders,
       count(*) FILTER (WHERE k.order_delivered_carrier_date < d.day + INTERVAL 1 DAY) AS with_carrier,
       count(*) FILTER (WHERE k.order_estimated_delivery_date < d.day + INTERVAL 1 DAY) AS overdue
FROM d LEFT JOIN k ON k.order_purchase_timestamp < d.day + INTERVAL 1 DAY
 AND (k.order_delivered_customer_date IS NULL OR k.order_delivered_customer_date >= d.day + INTERVAL 1 DAY)
GROUP BY 1

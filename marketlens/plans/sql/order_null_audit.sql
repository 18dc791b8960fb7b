-- Order rows and NULL counts of three lifecycle timestamps.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT count(*)::BIGINT AS total_rows,
       (count(*) - count(order_approved_at))::BIGINT AS nulls_in_orders_approved_at,
       (count(*) - count(order_delivered_carrier_date))::BIGINT AS nulls_in_carrier_date,
       (count(*) - count(order_delivered_customer_date))::BIGINT AS nulls_in_customer_date
FROM o

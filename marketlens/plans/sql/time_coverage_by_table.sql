-- Earliest, latest, distinct active days and NULLs of every timestamp column.
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, min(order_purchase_timestamp) AS min_value, max(order_purchase_timestamp) AS max_value, count(DISTINCT order_purchase_timestamp::DATE)::BIGINT AS active_days, (count(*) - count(order_purchase_timestamp))::BIGINT AS null_rows FROM order_headers
UNION ALL SELECT 'order_headers', 'order_approved_at', min(order_approved_at), max(order_approved_at), count(DISTINCT order_approved_at::DATE), count(*) - count(order_approved_at) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_delivered_carrier_date', min(order_delivered_carrier_date), max(order_delivered_carrier_date), count(DISTINCT order_delivered_carrier_date::DATE), count(*) - count(order_delivered_carrier_date) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_delivered_customer_date', min(order_delivered_customer_date), max(order_delivered_customer_date), count(DISTINCT order_delivered_customer_date::DATE), count(*) - count(order_delivered_customer_date) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_estimated_delivery_date', min(order_estimated_delivery_date), max(order_estimated_delivery_date), count(DISTINCT order_estimated_delivery_date::DATE), count(*) - count(order_estimated_delivery_date) FROM order_headers
UNION ALL SELECT 'order_items', 'shipping_limit_date', min(shipping_limit_date), max(shipping_limit_date), count(DISTINCT shipping_limit_date::DATE), count(*) - count(shipping_limit_date) FROM order_items
UNION ALL SELECT 'reviews', 'review_creation_date', min(review_creation_date), max(review_creation_date), count(DISTINCT review_creation_date::DATE), count(*) - count(review_creation_date) FROM reviews
UNION ALL SELECT 'reviews', 'review_answer_timestamp', min(review_answer_timestamp), max(review_answer_timestamp), count(DISTINCT review_answer_timestamp::DATE), count(*) - count(review_answer_timestamp) FROM reviews
UNION ALL SELECT 'order_updates', 'status_at', min(status_at), max(status_at), count(DISTINCT status_at::DATE), count(*) - count(status_at) FROM order_updates
UNION ALL SELECT 'order_updates', 'ingested_at', min(ingested_at), max(ingested_at), count(DISTINCT ingested_at::DATE), count(*) - count(ingested_at) FROM order_updates

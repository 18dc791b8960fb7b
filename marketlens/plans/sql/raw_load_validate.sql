-- Rows read, accepted, quarantined and collapsed as repeats, per raw table.
WITH c AS (
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
       count(*) FILTER (WHERE NOT (customer_id IS NULL)) AS rows_accepted,
       count(*) FILTER (WHERE customer_id IS NULL) AS rows_quarantined
FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows_read,
       count(*) FILTER (WHERE NOT (seller_id IS NULL)) AS rows_accepted,
       count(*) FILTER (WHERE seller_id IS NULL) AS rows_quarantined
FROM (SELECT DISTINCT * FROM sellers)
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read,
       count(*) FILTER (WHERE NOT (product_id IS NULL)) AS rows_accepted,
       count(*) FILTER (WHERE product_id IS NULL) AS rows_quarantined
FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS rows_read,
       count(*) FILTER (WHERE NOT (order_id IS NULL OR coalesce(order_approved_at < order_purchase_timestamp OR order_delivered_carrier_date < order_purchase_timestamp OR order_delivered_customer_date < order_purchase_timestamp, false))) AS rows_accepted,
       count(*) FILTER (WHERE order_id IS NULL OR coalesce(order_approved_at < order_purchase_timestamp OR order_delivered_carrier_date < order_purchase_timestamp OR order_delivered_customer_date < order_purchase_timestamp, false)) AS rows_quarantined
FROM (SELECT DISTINCT * FROM order_headers)
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_read,
       count(*) FILTER (WHERE NOT (order_id IS NULL OR coalesce(price <= 0 OR freight_value < 0, false))) AS rows_accepted,
       count(*) FILTER (WHERE order_id IS NULL OR coalesce(price <= 0 OR freight_value < 0, false)) AS rows_quarantined
FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS rows_read,
       count(*) FILTER (WHERE NOT (order_id IS NULL OR coalesce(payment_value < 0 OR payment_installments < 0, false))) AS rows_accepted,
       count(*) FILTER (WHERE order_id IS NULL OR coalesce(payment_value < 0 OR payment_installments < 0, false)) AS rows_quarantined
FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS rows_read,
       count(*) FILTER (WHERE NOT (review_id IS NULL OR coalesce(review_score NOT BETWEEN 1 AND 5, false))) AS rows_accepted,
       count(*) FILTER (WHERE review_id IS NULL OR coalesce(review_score NOT BETWEEN 1 AND 5, false)) AS rows_quarantined
FROM (SELECT DISTINCT * FROM reviews)
UNION ALL
SELECT 'order_updates' AS table_name, (SELECT count(*) FROM order_updates) AS rows_read,
       count(*) FILTER (WHERE NOT (update_id IS NULL)) AS rows_accepted,
       count(*) FILTER (WHERE update_id IS NULL) AS rows_quarantined
FROM (SELECT DISTINCT * FROM order_updates)
UNION ALL
SELECT 'category_names' AS table_name, (SELECT count(*) FROM category_names) AS rows_read,
       count(*) FILTER (WHERE NOT (product_category_name IS NULL)) AS rows_accepted,
       count(*) FILTER (WHERE product_category_name IS NULL) AS rows_quarantined
FROM (SELECT DISTINCT * FROM category_names)
)
SELECT table_name, rows_read::BIGINT AS rows_read, rows_accepted::BIGINT AS rows_accepted,
       rows_quarantined::BIGINT AS rows_quarantined, (rows_read - rows_accepted - rows_quarantined)::BIGINT AS rows_duplicate
FROM c

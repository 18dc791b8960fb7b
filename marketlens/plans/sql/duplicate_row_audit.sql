-- Stored, distinct and repeated rows and repeated first-column keys per table.
WITH c AS (
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT seller_id FROM sellers GROUP BY seller_id HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT order_id FROM order_headers GROUP BY order_id HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT order_id FROM order_items GROUP BY order_id HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT order_id FROM payments GROUP BY order_id HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT review_id FROM reviews GROUP BY review_id HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'order_updates' AS table_name, (SELECT count(*) FROM order_updates) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT update_id FROM order_updates GROUP BY update_id HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'category_names' AS table_name, (SELECT count(*) FROM category_names) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT product_category_name FROM category_names GROUP BY product_category_name HAVING count(*) > 1)) AS keys_repeated
)
SELECT table_name, total_rows::BIGINT AS total_rows, distinct_rows::BIGINT AS distinct_rows,
       (total_rows - distinct_rows)::BIGINT AS repeated_rows, keys_repeated::BIGINT AS keys_repeated
FROM c

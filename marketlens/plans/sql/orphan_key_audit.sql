-- Rows with a foreign key, and rows and keys whose target row is missing.
WITH c AS (
SELECT 'order_headers.customer_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers x WHERE x.customer_id = s.customer_id)) AS orphan_rows,
       count(DISTINCT s.customer_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers x WHERE x.customer_id = s.customer_id)) AS orphan_keys
FROM order_headers s WHERE s.customer_id IS NOT NULL
UNION ALL
SELECT 'order_items.order_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = s.order_id)) AS orphan_rows,
       count(DISTINCT s.order_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = s.order_id)) AS orphan_keys
FROM order_items s WHERE s.order_id IS NOT NULL
UNION ALL
SELECT 'order_items.product_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = s.product_id)) AS orphan_rows,
       count(DISTINCT s.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = s.product_id)) AS orphan_keys
FROM order_items s WHERE s.product_id IS NOT NULL
UNION ALL
SELECT 'order_items.seller_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sellers x WHERE x.seller_id = s.seller_id)) AS orphan_rows,
       count(DISTINCT s.seller_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sellers x WHERE x.seller_id = s.seller_id)) AS orphan_keys
FROM order_items s WHERE s.seller_id IS NOT NULL
UNION ALL
SELECT 'payments.order_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = s.order_id)) AS orphan_rows,
       count(DISTINCT s.order_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = s.order_id)) AS orphan_keys
FROM payments s WHERE s.order_id IS NOT NULL
UNION ALL
SELECT 'reviews.order_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = s.order_id)) AS orphan_rows,
       count(DISTINCT s.order_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = s.order_id)) AS orphan_keys
FROM reviews s WHERE s.order_id IS NOT NULL
UNION ALL
SELECT 'order_updates.order_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = s.order_id)) AS orphan_rows,
       count(DISTINCT s.order_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = s.order_id)) AS orphan_keys
FROM order_updates s WHERE s.order_id IS NOT NULL
)
SELECT reference, rows::BIGINT AS rows, orphan_rows::BIGINT AS orphan_rows, orphan_keys::BIGINT AS orphan_keys FROM c

-- Current order state from the export and the latest feed event of each order.
WITH o AS (SELECT DISTINCT * FROM order_headers),
u AS (SELECT DISTINCT * FROM order_updates),
w AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC, ingested_at DESC, update_id DESC) AS k FROM u),
e AS (SELECT * FROM w WHERE k = 1)
SELECT coalesce(o.order_id, e.order_id) AS order_id, o.customer_id, o.order_purchase_timestamp,
       coalesce(e.order_status, o.order_status) AS order_status, e.status_at AS status_changed_at,
       e.update_id AS last_update_id
FROM o FULL JOIN e ON o.order_id = e.order_id

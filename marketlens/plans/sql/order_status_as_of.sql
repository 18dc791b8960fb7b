-- Each order's status as of 2018-09-01 00:00:00.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_purchase_timestamp <= TIMESTAMP '2018-09-01 00:00:00'),
u AS (SELECT DISTINCT * FROM order_updates WHERE status_at <= TIMESTAMP '2018-09-01 00:00:00'),
w AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC, ingested_at DESC, update_id DESC) AS k FROM u),
e AS (SELECT * FROM w WHERE k = 1)
SELECT coalesce(e.order_id, o.order_id) AS order_id, coalesce(e.order_status, o.order_status) AS order_status,
       e.status_at AS status_at
FROM e FULL JOIN o ON e.order_id = o.order_id

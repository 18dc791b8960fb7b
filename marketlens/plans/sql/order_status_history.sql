-- Validity interval of every feed event.
WITH u AS (SELECT DISTINCT * FROM order_updates)
SELECT update_id, order_id, order_status, status_at AS valid_from,
       lead(status_at) OVER w AS valid_to, lead(update_id) OVER w IS NULL AS is_current
FROM u WINDOW w AS (PARTITION BY order_id ORDER BY status_at, ingested_at, update_id)

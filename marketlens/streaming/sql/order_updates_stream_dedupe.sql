-- The feed with each event once.
SELECT DISTINCT update_id, order_id, order_status, status_at, ingested_at, source_system FROM order_updates

-- Hourly counts of distinct status events by the hour the status took effect.
SELECT date_trunc('hour', status_at) AS window_start, order_status, count(DISTINCT update_id)::BIGINT AS events
FROM order_updates GROUP BY 1, 2

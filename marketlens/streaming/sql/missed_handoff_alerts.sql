-- Orders that their sellers had not handed over by the deadline.
WITH d AS (SELECT order_id, seller_id, min(shipping_limit_date) AS deadline FROM order_items GROUP BY 1, 2),
u AS (SELECT order_id, min(status_at) FILTER (WHERE order_status IN ('shipped', 'delivered')) AS handed_over_at,
             min(status_at) FILTER (WHERE order_status = 'canceled') AS canceled_at FROM order_updates GROUP BY 1)
SELECT order_id, seller_id, deadline, handed_over_at FROM d JOIN u USING (order_id)
WHERE deadline < (SELECT max(status_at) FROM order_updates) AND (handed_over_at IS NULL OR handed_over_at > deadline)
  AND (canceled_at IS NULL OR canceled_at > deadline)

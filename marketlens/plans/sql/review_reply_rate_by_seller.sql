-- Reviews of each seller's delivered orders answered within 48 hours.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT seller_id, order_id FROM i JOIN o USING (order_id) WHERE order_status = 'delivered'),
g AS (SELECT seller_id, count(r.order_id) AS n, count(*) FILTER (WHERE r.review_answer_timestamp <= r.review_creation_date + INTERVAL 48 HOUR) AS k
      FROM p LEFT JOIN reviews r USING (order_id) GROUP BY 1)
SELECT seller_id, n AS reviews, k AS answered_in_two_days, (((20000 * k + n) // nullif(2 * n, 0))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS reply_rate_percent
FROM g

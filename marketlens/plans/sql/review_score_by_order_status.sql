-- Review scores by the status in force when the review was written.
WITH u AS (SELECT DISTINCT * FROM order_updates),
r AS (SELECT row_number() OVER () AS id, * FROM reviews WHERE order_id IN (SELECT order_id FROM u)),
s AS (SELECT r.id, r.review_score, u.order_status,
             row_number() OVER (PARTITION BY r.id ORDER BY u.status_at DESC NULLS LAST, u.ingested_at DESC, u.update_id DESC) AS k
      FROM r LEFT JOIN u ON u.order_id = r.order_id AND u.status_at <= r.review_creation_date)
SELECT order_status, count(*) AS reviews,
       (((200 * sum(review_score) + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_review_score,
       count(*) FILTER (WHERE review_score <= 2) AS low_reviews
FROM s WHERE k = 1 GROUP BY 1

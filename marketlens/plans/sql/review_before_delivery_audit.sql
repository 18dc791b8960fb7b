-- Reviews created before delivery or before purchase, per score.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT r.review_score::INTEGER AS review_score, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE r.review_creation_date < o.order_delivered_customer_date)::BIGINT AS before_delivery,
       count(*) FILTER (WHERE r.review_creation_date < o.order_purchase_timestamp)::BIGINT AS before_purchase,
       count(*) FILTER (WHERE o.order_delivered_customer_date IS NULL)::BIGINT AS no_delivery
FROM reviews r JOIN o ON r.order_id = o.order_id
GROUP BY r.review_score

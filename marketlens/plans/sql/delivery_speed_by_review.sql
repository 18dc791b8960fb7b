-- Mean delivery days and days early per review score.
WITH o AS (SELECT DISTINCT * FROM order_headers),
j AS (SELECT r.review_score,
             (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))::HUGEINT AS took,
             (epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_delivered_customer_date))::HUGEINT AS early
      FROM o JOIN reviews r ON o.order_id = r.order_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL),
g AS (SELECT review_score, count(*) AS n, sum(took) AS st, count(took)::HUGEINT * 86400000000 AS dt,
             sum(early) AS se, count(early)::HUGEINT * 86400000000 AS de
      FROM j GROUP BY review_score)
SELECT review_score::INTEGER AS review_score, n::BIGINT AS total_orders,
       ((sign(st) * ((20 * abs(st) + dt) // (2 * dt)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_delivery_days,
       ((sign(se) * ((20 * abs(se) + de) // (2 * nullif(de, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS no_of_days_arrived_earlier
FROM g
ORDER BY review_score DESC NULLS FIRST

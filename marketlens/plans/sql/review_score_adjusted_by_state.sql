WITH r AS (SELECT order_id, avg(review_score) AS score FROM reviews GROUP BY order_id),
o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 'delivered'
      AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
d AS (SELECT customer_state, score, round(date_diff('microsecond', order_delivered_customer_date, order_estimated_delivery_date) / 86400000000.0, 1) AS early
      FROM o JOIN customers USING (customer_id) LEFT JOIN r USING (order_id)),
c AS (SELECT customer_state, CASE WHEN early >= 7 THEN 1 WHEN early >= 1 THEN 2 WHEN early >= -3 THEN 3 ELSE 4 END AS class,
             count(*) AS n, count(score) AS scored, sum(score) AS total, avg(score) AS mean
      FROM d GROUP BY ALL)
SELECT customer_state, sum(n)::BIGINT AS orders, sum(scored)::BIGINT AS reviewed_orders,
       round(sum(total) / nullif(sum(scored), 0) + 1e-9, 2)::DECIMAL(38,2) AS raw_score,
       round(sum(n * mean) / sum(n) FILTER (scored > 0) + 1e-9, 2)::DECIMAL(38,2) AS adjusted_score
FROM c GROUP BY customer_state

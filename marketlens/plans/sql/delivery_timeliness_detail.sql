-- Per order and review row: rounded durations, score and earliness bucket.
WITH o AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT o.order_id, o.customer_id, o.order_status, r.review_score,
             epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS a,
             epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp) AS e,
             epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_delivered_customer_date) AS m
      FROM o LEFT JOIN reviews r ON o.order_id = r.order_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
        AND o.order_estimated_delivery_date IS NOT NULL),
x AS (SELECT order_id, customer_id, order_status, review_score,
             ((sign(a) * ((20 * abs(a) + 86400000000) // 172800000000))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS actual_delivery_days,
             ((sign(e) * ((20 * abs(e) + 86400000000) // 172800000000))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS estimated_delivery_days,
             ((sign(m) * ((20 * abs(m) + 86400000000) // 172800000000))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS days_early_or_late
      FROM d)
SELECT order_id, customer_id, order_status, actual_delivery_days, estimated_delivery_days, days_early_or_late,
       review_score::INTEGER AS review_score,
       CASE WHEN days_early_or_late >= 7 THEN '1. Very early (7+ days)'
            WHEN days_early_or_late >= 1 THEN '2. Early (1-6 days)'
            WHEN days_early_or_late >= -3 THEN '3. On time (0 to -3 days)'
            ELSE '4. Late (3+ days late)' END AS delivery_category
FROM x

-- Share, mean rounded duration and review score per earliness bucket.
WITH o AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT r.review_score,
             epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS a,
             epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_delivered_customer_date) AS m
      FROM o LEFT JOIN reviews r ON o.order_id = r.order_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
        AND o.order_estimated_delivery_date IS NOT NULL),
x AS (SELECT review_score,
             sign(a) * ((20 * abs(a) + 86400000000) // 172800000000) AS a10,
             sign(m) * ((20 * abs(m) + 86400000000) // 172800000000) AS m10
      FROM d),
c AS (SELECT *, CASE WHEN m10 >= 70 THEN '1. Very early (7+ days)'
                     WHEN m10 >= 10 THEN '2. Early (1-6 days)'
                     WHEN m10 >= -30 THEN '3. On time (0 to -3 days)'
                     ELSE '4. Late (3+ days late)' END AS delivery_category FROM x),
g AS (SELECT delivery_category, count(*)::HUGEINT AS n, sum(a10)::HUGEINT AS sa,
             sum(review_score)::HUGEINT AS ss, count(review_score)::HUGEINT AS sn
      FROM c GROUP BY delivery_category),
t AS (SELECT sum(n) AS total FROM g)
SELECT delivery_category, n::BIGINT AS total_orders,
       (((20000 * n + total) // (2 * total))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS pct_of_orders,
       ((sign(sa) * ((2 * abs(sa) + n) // (2 * n)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_actual_days,
       ((sign(ss) * ((200 * abs(ss) + sn) // (2 * nullif(sn, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_review_score
FROM g, t
ORDER BY delivery_category

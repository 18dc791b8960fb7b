-- Correlation of the review score with five facts of the delivered order.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
l AS (SELECT order_id, sum(price)::DOUBLE AS v, sum(freight_value)::DOUBLE AS f, count(*)::DOUBLE AS n FROM i GROUP BY 1),
r AS (SELECT reviews.review_score::DOUBLE AS s,
             (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000 AS d,
             (epoch_us(order_estimated_delivery_date) - epoch_us(order_delivered_customer_date)) / 86400000000 AS e, v, f, n
      FROM reviews JOIN o USING (order_id) LEFT JOIN l USING (order_id)
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT 'delivery_days' AS fact, count(d) AS reviews, corr(s, d) AS correlation FROM r
UNION ALL SELECT 'days_early', count(e), corr(s, e) FROM r
UNION ALL SELECT 'item_value', count(v), corr(s, v) FROM r
UNION ALL SELECT 'freight_value', count(f), corr(s, f) FROM r
UNION ALL SELECT 'item_lines', count(n), corr(s, n) FROM r

-- Exact nearest-rank median and 90th percentile of delivery days per state.
WITH o AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT c.customer_state, epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS us
      FROM o JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL),
r AS (SELECT customer_state, us, row_number() OVER (PARTITION BY customer_state ORDER BY us) AS k,
             count(*) OVER (PARTITION BY customer_state) AS n FROM d),
g AS (SELECT customer_state, max(n) AS orders,
             max(us) FILTER (WHERE k = (n + 1) // 2)::HUGEINT AS p50,
             max(us) FILTER (WHERE k = (9 * n + 9) // 10)::HUGEINT AS p90 FROM r GROUP BY 1)
SELECT customer_state, orders::BIGINT AS orders,
       ((sign(p50) * ((200 * abs(p50) + 86400000000) // 172800000000))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS median_days,
       ((sign(p90) * ((200 * abs(p90) + 86400000000) // 172800000000))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS p90_days
FROM g

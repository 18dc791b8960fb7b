-- Orders per band of hours from purchase to approval.
WITH o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS us FROM o WHERE order_approved_at IS NOT NULL),
r AS (SELECT sign(us) * ((20 * abs(us) + 3600000000) // 7200000000) AS h10 FROM l),
g AS (SELECT CASE WHEN h10 < 10 THEN 'under 1 hour' WHEN h10 < 240 THEN 'under 1 day' WHEN h10 < 720 THEN '1 to 3 days'
                  ELSE '3 days or more' END AS lag_band, count(*)::HUGEINT AS orders, sum(h10)::HUGEINT AS s FROM r GROUP BY 1)
SELECT lag_band, orders::BIGINT AS orders,
       ((sign(s) * ((2 * abs(s) + orders) // (2 * orders)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_lag_hours
FROM g

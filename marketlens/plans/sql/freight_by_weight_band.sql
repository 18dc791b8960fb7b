-- Mean freight and freight share of price per product weight band.
WITH i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT CASE WHEN pr.product_weight_g IS NULL THEN 'unknown' WHEN pr.product_weight_g < 500 THEN 'under 0.5 kg'
                  WHEN pr.product_weight_g < 2000 THEN '0.5 to 2 kg' WHEN pr.product_weight_g < 10000 THEN '2 to 10 kg'
                  ELSE '10 kg or more' END AS weight_band,
             count(*)::HUGEINT AS lines, (sum(i.freight_value) * 100)::HUGEINT AS f, (sum(i.price) * 100)::HUGEINT AS p
      FROM i JOIN products pr ON i.product_id = pr.product_id GROUP BY 1)
SELECT weight_band, lines::BIGINT AS lines,
       ((sign(f) * ((2 * abs(f) + lines) // (2 * lines)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_freight,
       ((sign(f) * sign(p) * ((20000 * abs(f) + abs(p)) // (2 * abs(nullif(p, 0)))))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS freight_percent
FROM g

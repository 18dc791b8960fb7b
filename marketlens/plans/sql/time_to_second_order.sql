-- Share of people without a second order by days since their first.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT customer_unique_id AS person, order_id, order_purchase_timestamp AS t FROM o JOIN customers USING (customer_id)),
n AS (SELECT person, t, row_number() OVER w AS k, lead(t) OVER w AS second FROM p WINDOW w AS (PARTITION BY person ORDER BY t, order_id)),
w AS (SELECT (epoch_us(coalesce(second, (SELECT max(t) FROM p))) - epoch_us(t)) // 86400000000 AS days, second IS NOT NULL AS back FROM n WHERE k = 1),
g AS (SELECT days, count(*) FILTER (WHERE back) AS returned, count(*) AS ended FROM w GROUP BY 1),
r AS (SELECT days, returned, sum(ended) OVER (ORDER BY days DESC) AS at_risk FROM g)
SELECT days::INT AS days, at_risk::BIGINT AS at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS not_returned_share
FROM r WHERE returned > 0

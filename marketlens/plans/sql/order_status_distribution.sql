-- Orders per status and their percentage, rounded half away from zero.
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT order_status, count(*)::HUGEINT AS n FROM o GROUP BY order_status),
t AS (SELECT sum(n) AS total FROM g)
SELECT order_status, n::BIGINT AS total_orders,
       (((20000 * n + total) // (2 * total))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS percentage
FROM g, t
ORDER BY total_orders DESC, order_status NULLS LAST

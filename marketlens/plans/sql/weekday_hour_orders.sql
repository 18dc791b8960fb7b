-- Orders by weekday (1 Monday .. 7 Sunday) and hour, with their share.
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT isodow(order_purchase_timestamp)::INTEGER AS weekday, hour(order_purchase_timestamp)::INTEGER AS hour,
             count(*)::HUGEINT AS orders FROM o GROUP BY 1, 2),
t AS (SELECT sum(orders) AS total FROM g)
SELECT weekday, hour, orders::BIGINT AS orders,
       (((20000 * orders + total) // (2 * total))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS share_percent
FROM g, t

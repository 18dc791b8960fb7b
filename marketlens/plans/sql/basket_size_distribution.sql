-- Orders by number of item lines and distinct sellers, with mean order value.
WITH i AS (SELECT DISTINCT * FROM order_items),
b AS (SELECT order_id, count(*) AS lines, count(DISTINCT seller_id) AS sellers, sum(price) AS value FROM i GROUP BY 1),
g AS (SELECT lines, sellers, count(*)::HUGEINT AS orders, (sum(value) * 100)::HUGEINT AS v FROM b GROUP BY 1, 2)
SELECT lines::INTEGER AS lines, sellers::INTEGER AS sellers, orders::BIGINT AS orders,
       ((sign(v) * ((2 * abs(v) + orders) // (2 * orders)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_order_value
FROM g

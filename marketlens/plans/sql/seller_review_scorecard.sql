-- Review score per seller counted once per reviewed order.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
pr AS (SELECT DISTINCT i.seller_id, i.order_id FROM i JOIN o ON i.order_id = o.order_id WHERE o.order_status = 'delivered'),
rv AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS c FROM reviews GROUP BY 1),
sc AS (SELECT pr.seller_id, rv.s, rv.c FROM pr LEFT JOIN rv ON pr.order_id = rv.order_id),
g AS (SELECT seller_id, count(*) AS orders, count(c) AS reviewed,
             sum(s * (2520 // c))::HUGEINT AS num, (count(c) * 2520)::HUGEINT AS den,
             count(*) FILTER (WHERE s <= 2 * c) AS low
      FROM sc GROUP BY 1)
SELECT seller_id, orders::BIGINT AS orders, reviewed::BIGINT AS reviewed_orders,
       ((sign(num) * ((200 * abs(num) + den) // (2 * nullif(den, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_review_score,
       low::BIGINT AS low_review_orders
FROM g

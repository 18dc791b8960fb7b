-- Concentration of delivered item revenue among sellers.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT i.seller_id, (sum(i.price) * 100)::HUGEINT AS r FROM i JOIN o ON i.order_id = o.order_id
      WHERE o.order_status = 'delivered' GROUP BY 1),
k AS (SELECT r, row_number() OVER (ORDER BY r, seller_id) AS i, row_number() OVER (ORDER BY r DESC, seller_id) AS d FROM r),
g AS (SELECT count(*)::HUGEINT AS n, sum(r)::HUGEINT AS t, max(r)::HUGEINT AS top1,
             sum(r) FILTER (WHERE d <= 10)::HUGEINT AS top10, sum(i * r)::HUGEINT AS w FROM k),
x AS (SELECT *, 2 * w - (n + 1) * t AS gn, n * t AS gd FROM g)
SELECT n::BIGINT AS sellers,
       (((20000 * top1 + t) // (2 * t))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS top1_percent,
       (((20000 * top10 + t) // (2 * t))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS top10_percent,
       ((sign(gn) * ((20000 * abs(gn) + gd) // (2 * gd)))::DECIMAL(38,0) * 0.0001)::DECIMAL(38,4) AS gini
FROM x

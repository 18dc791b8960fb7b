-- Mean review score and share of low scores per category, once per review and category.
WITH i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT i.order_id, p.product_category_name FROM i JOIN products p ON i.product_id = p.product_id),
g AS (SELECT c.product_category_name, count(*)::HUGEINT AS n, sum(r.review_score)::HUGEINT AS s,
             count(r.review_score)::HUGEINT AS sn, count(*) FILTER (WHERE r.review_score <= 2)::HUGEINT AS low
      FROM reviews r JOIN c ON r.order_id = c.order_id GROUP BY 1)
SELECT product_category_name, n::BIGINT AS reviews,
       ((sign(s) * ((200 * abs(s) + sn) // (2 * nullif(sn, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_score,
       (((20000 * low + n) // (2 * n))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS low_score_percent
FROM g

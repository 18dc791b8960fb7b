-- Review rows per score and their percentage of all review rows.
WITH g AS (SELECT review_score, count(*)::HUGEINT AS n FROM reviews GROUP BY review_score),
t AS (SELECT sum(n) AS total FROM g)
SELECT review_score::INTEGER AS review_score, n::BIGINT AS total_reviews,
       (((20000 * n + total) // (2 * total))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS percentage
FROM g, t
ORDER BY review_score DESC NULLS FIRST

-- Most frequent comment words for low and high scores.
WITH r AS (SELECT row_number() OVER () AS rid, CASE WHEN review_score <= 2 THEN 'low' WHEN review_score >= 4 THEN 'high' END AS score_group,
                  regexp_extract_all(lower(review_comment_message), '\p{L}+') AS w
           FROM reviews WHERE review_comment_message IS NOT NULL),
x AS (SELECT rid, score_group, unnest(w) AS word FROM r WHERE score_group IS NOT NULL),
g AS (SELECT score_group, word, count(*) AS occurrences, count(DISTINCT rid) AS reviews FROM x GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY score_group ORDER BY occurrences DESC, word) AS n FROM g)
SELECT score_group, word, occurrences::BIGINT AS occurrences, reviews::BIGINT AS reviews FROM k WHERE n <= 50

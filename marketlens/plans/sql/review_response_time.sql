-- Hours from review creation to answer, per score.
WITH w AS (SELECT review_score, (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date))::HUGEINT AS us FROM reviews),
g AS (SELECT review_score, count(*) AS reviews, count(us) AS answered, sum(us) AS s,
             count(us)::HUGEINT * 3600000000 AS d, max(us) AS mx FROM w GROUP BY 1)
SELECT review_score::INTEGER AS review_score, reviews::BIGINT AS reviews, answered::BIGINT AS answered,
       ((sign(s) * ((20 * abs(s) + d) // (2 * nullif(d, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_answer_hours,
       ((sign(mx) * ((20 * abs(mx) + 3600000000) // 7200000000))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS max_answer_hours
FROM g

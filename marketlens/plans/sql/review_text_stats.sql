-- Presence and length of review comments by score.
WITH r AS (SELECT review_score, review_comment_message AS m,
                  review_comment_message IS NOT NULL AND trim(review_comment_message) != '' AS present FROM reviews),
g AS (SELECT review_score, count(*) AS reviews, count(*) FILTER (WHERE present)::HUGEINT AS wm,
             sum(length(m)) FILTER (WHERE present)::HUGEINT AS s, max(length(m)) FILTER (WHERE present) AS mx FROM r GROUP BY 1)
SELECT review_score::INTEGER AS review_score, reviews::BIGINT AS reviews, wm::BIGINT AS with_message,
       ((sign(s) * ((20 * abs(s) + wm) // (2 * nullif(wm, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_length,
       mx::INTEGER AS max_length
FROM g

-- One review per order, the most recently created.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC,
                  review_answer_timestamp DESC NULLS LAST, review_id DESC, review_score) AS k FROM reviews)
SELECT review_id, order_id, review_score::INTEGER AS review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM r WHERE k = 1

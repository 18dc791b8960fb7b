-- The 20 sellers with the highest revenue, placed among all sellers.
-- A line counts once for every review of its order, and once without any.
WITH delivered AS (SELECT DISTINCT order_id FROM order_headers WHERE order_status = 'delivered'),
opinions AS (SELECT order_id, greatest(count(reviews.order_id), 1) AS times, sum(review_score) AS stars, count(review_score) AS rated
             FROM delivered LEFT JOIN reviews USING (order_id) GROUP BY order_id),
lines AS (SELECT DISTINCT order_id, order_item_id, seller_id, CAST(price * 100 AS HUGEINT) AS cents FROM order_items),
sold AS (SELECT seller_id, count(DISTINCT order_id) AS total_orders, CAST(sum(cents * times) AS HUGEINT) AS cents,
                CAST(sum(times) AS HUGEINT) AS priced, CAST(sum(stars) AS HUGEINT) AS stars, CAST(sum(rated) AS HUGEINT) AS rated
         FROM lines JOIN opinions USING (order_id) GROUP BY seller_id)
SELECT seller_id, seller_city, seller_state, total_orders,
       CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_revenue,
       CAST(CAST((2 * cents + priced) // (2 * priced) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_item_price,
       CAST(CAST((200 * stars + rated) // nullif(2 * rated, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_review_score,
       CAST(rank() OVER by_revenue AS INTEGER) AS revenue_rank,
       CAST(dense_rank() OVER by_revenue AS INTEGER) AS revenue_dense_rank,
       CAST(ntile(4) OVER (ORDER BY cents DESC, seller_id) AS INTEGER) AS revenue_quartile
FROM sold JOIN sellers USING (seller_id)
WINDOW by_revenue AS (ORDER BY cents DESC)
ORDER BY revenue_rank, seller_id
LIMIT 20

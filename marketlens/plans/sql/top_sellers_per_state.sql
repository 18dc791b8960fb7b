-- Three highest-revenue sellers of each seller state.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT s.seller_state, s.seller_id, count(DISTINCT i.order_id) AS orders, sum(i.price) AS revenue
      FROM i JOIN sellers s ON i.seller_id = s.seller_id JOIN o ON i.order_id = o.order_id
      WHERE o.order_status = 'delivered' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id) AS k FROM g)
SELECT seller_state, k::INTEGER AS state_rank, seller_id, orders::BIGINT AS orders, revenue::DECIMAL(38,2) AS revenue
FROM r WHERE k <= 3

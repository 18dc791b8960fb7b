-- Revenue rank, dense rank and quartile of every seller with delivered sales.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
m AS (SELECT i.seller_id, sum(i.price) AS total_revenue
      FROM i JOIN o ON i.order_id = o.order_id
      WHERE o.order_status = 'delivered' GROUP BY i.seller_id)
SELECT seller_id, total_revenue::DECIMAL(38,2) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC)::INTEGER AS revenue_rank,
       dense_rank() OVER (ORDER BY total_revenue DESC)::INTEGER AS revenue_dense_rank,
       ntile(4) OVER (ORDER BY total_revenue DESC, seller_id)::INTEGER AS revenue_quartile
FROM m

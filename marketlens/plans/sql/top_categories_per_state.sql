-- Five highest-revenue categories of each customer state.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT c.customer_state, pr.product_category_name, sum(i.price) AS revenue, count(*) AS lines
      FROM i JOIN products pr ON i.product_id = pr.product_id JOIN o ON i.order_id = o.order_id
             JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY revenue DESC, product_category_name NULLS LAST) AS k FROM g)
SELECT customer_state, k::INTEGER AS category_rank, product_category_name, lines::BIGINT AS lines,
       revenue::DECIMAL(38,2) AS revenue
FROM r WHERE k <= 5

-- Per state, the share of persons with two or more orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
j AS (SELECT c.customer_unique_id, c.customer_state, o.order_id, o.order_purchase_timestamp
      FROM o JOIN customers c ON o.customer_id = c.customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, order_id DESC) AS k,
             count(DISTINCT order_id) OVER (PARTITION BY customer_unique_id) AS n FROM j),
g AS (SELECT customer_state, count(*)::HUGEINT AS people, count(*) FILTER (WHERE n >= 2)::HUGEINT AS rp FROM r WHERE k = 1 GROUP BY 1)
SELECT customer_state, people::BIGINT AS people, rp::BIGINT AS repeat_people,
       (((20000 * rp + people) // (2 * people))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS repeat_percent
FROM g

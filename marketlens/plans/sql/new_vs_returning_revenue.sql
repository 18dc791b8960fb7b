-- Delivered revenue of people's first orders and of later ones, by month.
WITH o AS (SELECT DISTINCT * FROM order_headers),
y AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
p AS (SELECT o.*, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) = 1 AS new FROM o JOIN customers USING (customer_id)),
g AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) FILTER (WHERE new) AS a, count(*) FILTER (WHERE NOT new) AS b,
             coalesce(sum(paid) FILTER (WHERE new), 0)::DECIMAL(38,2) AS c, coalesce(sum(paid) FILTER (WHERE NOT new), 0)::DECIMAL(38,2) AS d
      FROM p JOIN y USING (order_id) WHERE order_status = 'delivered' GROUP BY 1),
h AS (SELECT *, (d * 100)::HUGEINT AS x, ((c + d) * 100)::HUGEINT AS z FROM g)
SELECT month, a AS new_orders, b AS returning_orders, c AS new_revenue, d AS returning_revenue,
       (((20000 * x + z) // nullif(2 * z, 0))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS returning_percent
FROM h

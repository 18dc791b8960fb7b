-- Freight relative to item price per customer state, delivered orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT c.customer_state, count(*)::HUGEINT AS lines, sum(i.price) AS price, sum(i.freight_value) AS freight
      FROM i JOIN o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' GROUP BY 1),
x AS (SELECT *, (freight * 100)::HUGEINT AS f, (price * 100)::HUGEINT AS p FROM g)
SELECT customer_state, lines::BIGINT AS lines, price::DECIMAL(38,2) AS price, freight::DECIMAL(38,2) AS freight,
       ((sign(f) * sign(p) * ((20000 * abs(f) + abs(p)) // (2 * abs(nullif(p, 0)))))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS freight_percent,
       ((sign(f) * ((2 * abs(f) + lines) // (2 * lines)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_freight
FROM x

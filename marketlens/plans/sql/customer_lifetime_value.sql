-- Lifetime payments, orders and mean days between orders per person.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_status NOT IN ('canceled', 'unavailable')),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
g AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, coalesce(sum(p.paid), 0) AS total_paid,
             min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
      FROM o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN p ON o.order_id = p.order_id GROUP BY 1),
x AS (SELECT *, (epoch_us(last_purchase) - epoch_us(first_purchase))::HUGEINT AS us,
             (orders - 1)::HUGEINT * 86400000000 AS d FROM g)
SELECT customer_unique_id, orders::BIGINT AS orders, total_paid::DECIMAL(38,2) AS total_paid, first_purchase, last_purchase,
       ((sign(us) * ((20 * abs(us) + d) // (2 * nullif(d, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_days_between
FROM x

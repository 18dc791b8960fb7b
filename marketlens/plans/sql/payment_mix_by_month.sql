-- Each payment type's share of monthly payment value.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT DISTINCT * FROM payments),
g AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.payment_type,
             count(*) AS payments, sum(p.payment_value) AS value
      FROM p JOIN o ON p.order_id = o.order_id GROUP BY 1, 2),
t AS (SELECT *, (value * 100)::HUGEINT AS a, (sum(value) OVER (PARTITION BY month) * 100)::HUGEINT AS b FROM g)
SELECT month, payment_type, payments::BIGINT AS payments, value::DECIMAL(38,2) AS value,
       ((sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(nullif(b, 0)))))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS value_percent
FROM t

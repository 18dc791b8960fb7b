-- Payment rows, mean value and mean installments per payment type.
WITH p AS (SELECT DISTINCT * FROM payments),
g AS (SELECT payment_type, count(*) AS n,
             sum(payment_value * 100)::HUGEINT AS cents, count(payment_value)::HUGEINT AS nv,
             sum(payment_installments)::HUGEINT AS inst, count(payment_installments)::HUGEINT AS ni
      FROM p GROUP BY payment_type)
SELECT payment_type, n::BIGINT AS total_payments,
       ((sign(cents) * ((2 * abs(cents) + nv) // (2 * nv)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_payment_value,
       ((sign(inst) * ((20 * abs(inst) + ni) // (2 * ni)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_installments
FROM g
ORDER BY total_payments DESC, payment_type NULLS LAST

-- Credit card installment use by payment value band.
WITH p AS (SELECT DISTINCT * FROM payments WHERE payment_type = 'credit_card'),
g AS (SELECT CASE WHEN payment_value < 50 THEN 'under 50' WHEN payment_value < 100 THEN '50 to 100'
                  WHEN payment_value < 200 THEN '100 to 200' WHEN payment_value < 500 THEN '200 to 500'
                  ELSE '500 or more' END AS value_band,
             count(*)::HUGEINT AS payments, sum(payment_installments)::HUGEINT AS inst, count(payment_installments)::HUGEINT AS ni,
             count(*) FILTER (WHERE payment_installments <= 1)::HUGEINT AS single, max(payment_installments) AS max_installments
      FROM p GROUP BY 1)
SELECT value_band, payments::BIGINT AS payments,
       ((sign(inst) * ((20 * abs(inst) + ni) // (2 * ni)))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS avg_installments,
       (((20000 * single + payments) // (2 * payments))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS single_percent,
       max_installments::INTEGER AS max_installments
FROM g

-- Payment rows and value per payment type, repeated rows once.
SELECT payment_type, count(*)::BIGINT AS total_payments, sum(payment_value)::DECIMAL(38,2) AS total_value
FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_type

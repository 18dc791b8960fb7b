-- One payment summary row per order.
WITH p AS (SELECT DISTINCT * FROM payments),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential, payment_value DESC, payment_type NULLS LAST) AS k FROM p)
SELECT order_id, count(*)::BIGINT AS entries, sum(payment_value)::DECIMAL(38,2) AS total_paid,
       max(payment_type) FILTER (WHERE k = 1) AS main_type,
       max(payment_installments)::INTEGER AS max_installments,
       coalesce(bool_or(payment_type = 'voucher'), false) AS uses_voucher
FROM r GROUP BY order_id

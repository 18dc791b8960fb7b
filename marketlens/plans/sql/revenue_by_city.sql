-- Top 20 customer cities by delivered payment revenue, spelling variants merged.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT DISTINCT * FROM payments)
SELECT c.customer_state, strip_accents(lower(regexp_replace(trim(c.customer_city), '\s+', ' ', 'g'))) AS normalized_city,
       count(DISTINCT o.order_id)::BIGINT AS orders, sum(p.payment_value)::DECIMAL(38,2) AS revenue
FROM o JOIN customers c ON o.customer_id = c.customer_id JOIN p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2
ORDER BY revenue DESC, customer_state NULLS LAST, normalized_city NULLS LAST LIMIT 20

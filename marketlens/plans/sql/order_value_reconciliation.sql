-- Orders whose payments differ from item prices plus freight.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT order_id, sum(price + freight_value) AS billed FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT o.order_id, o.order_status, i.billed::DECIMAL(38,2) AS billed, p.paid::DECIMAL(38,2) AS paid,
       (p.paid - i.billed)::DECIMAL(38,2) AS difference
FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
WHERE (i.billed IS NULL) != (p.paid IS NULL) OR i.billed != p.paid

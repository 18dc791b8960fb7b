-- Daily orders and payment value, gaps filled, with a trailing seven-day mean.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
d AS (SELECT o.order_purchase_timestamp::DATE AS day, count(*) AS orders, sum(p.paid) AS value
      FROM o LEFT JOIN p ON o.order_id = p.order_id GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d),
f AS (SELECT cal.day, coalesce(d.orders, 0) AS orders, coalesce(d.value, 0) AS value FROM cal LEFT JOIN d ON cal.day = d.day),
w AS (SELECT *, sum(orders) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::HUGEINT AS s,
             count(*) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::HUGEINT AS n FROM f)
SELECT day, orders::BIGINT AS orders, value::DECIMAL(38,2) AS value,
       (((200 * s + n) // (2 * n))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS avg_orders_7d
FROM w ORDER BY day

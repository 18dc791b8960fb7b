-- Late orders per state by who missed the time: seller or carrier.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
u AS (SELECT order_id, min(shipping_limit_date) AS due FROM i GROUP BY 1),
g AS (SELECT customer_state, count(*) AS n, count(*) FILTER (WHERE order_delivered_carrier_date > due) AS s,
             count(*) FILTER (WHERE order_delivered_carrier_date <= due) AS c
      FROM o JOIN customers USING (customer_id) LEFT JOIN u USING (order_id)
      WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date GROUP BY 1)
SELECT customer_state, n AS late_orders, s AS seller_late, c AS carrier_late, n - s - c AS unknown,
       (((20000 * s + n) // (2 * n))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS seller_late_percent
FROM g

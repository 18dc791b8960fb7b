WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 'delivered'
           AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
d AS (SELECT customer_state, date_trunc('month', order_purchase_timestamp) AS m, order_delivered_customer_date AS arrived,
             date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS took,
             date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0 AS promised,
             order_delivered_customer_date <= order_estimated_delivery_date AS kept
      FROM o JOIN customers USING (customer_id)),
months AS (SELECT DISTINCT customer_state, m FROM d),
learned AS (SELECT a.customer_state, a.m, greatest(ceil(quantile_disc(b.took, 0.9)), 0) AS days
            FROM months a JOIN d b ON a.customer_state IS NOT DISTINCT FROM b.customer_state AND b.arrived < a.m
            GROUP BY a.customer_state, a.m)
SELECT d.customer_state, strftime(d.m, '%Y-%m') AS month, count(*) AS orders, days::INT AS learned_days,
       round(100.0 * count(*) FILTER (took <= days) / count(*) + 1e-9, 2)::DECIMAL(38,2) AS learned_on_time_percent,
       round(100.0 * count(*) FILTER (kept) / count(*) + 1e-9, 2)::DECIMAL(38,2) AS given_on_time_percent,
       round(avg(promised) - days, 1)::DECIMAL(38,1) AS avg_days_saved
FROM d JOIN learned l ON d.customer_state IS NOT DISTINCT FROM l.customer_state AND d.m = l.m
GROUP BY d.customer_state, d.m, days

-- Monthly payment revenue of delivered orders with growth over the previous month with rows.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT DISTINCT * FROM payments),
m AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
             count(DISTINCT o.order_id) AS total_orders, sum(p.payment_value) AS revenue
      FROM o JOIN p ON o.order_id = p.order_id
      WHERE o.order_status = 'delivered'
      GROUP BY 1),
l AS (SELECT month, total_orders, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM m),
c AS (SELECT *, ((revenue - prev) * 100)::HUGEINT AS a, (prev * 100)::HUGEINT AS b FROM l)
SELECT month, total_orders::BIGINT AS total_orders, revenue::DECIMAL(38,2) AS revenue,
       prev::DECIMAL(38,2) AS prev_month_revenue,
       ((sign(a) * sign(b) * ((2 * abs(a) * 1000 + abs(b)) // (2 * abs(nullif(b, 0)))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS mom_growth_percent
FROM c
ORDER BY month

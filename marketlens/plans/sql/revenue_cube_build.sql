-- Delivered item revenue by state, category and month, with every subtotal.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items)
SELECT grouping(customer_state) = 0 AS by_state, grouping(product_category_name) = 0 AS by_category, grouping(m) = 0 AS by_month,
       customer_state, product_category_name, m AS month, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(price)::DECIMAL(38,2) AS revenue
FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS m FROM i JOIN o USING (order_id) JOIN customers USING (customer_id)
      JOIN products USING (product_id) WHERE order_status = 'delivered')
GROUP BY CUBE (customer_state, product_category_name, m) HAVING count(*) > 0

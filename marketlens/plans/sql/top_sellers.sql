-- Sellers with the most delivered item revenue, in whole currency units.
WITH delivered AS (SELECT DISTINCT order_id FROM order_headers WHERE order_status = 'delivered'),
lines AS (SELECT DISTINCT order_id, order_item_id, seller_id, CAST(price * 100 AS HUGEINT) AS cents
          FROM order_items SEMI JOIN delivered USING (order_id)),
sold AS (SELECT seller_id, count(DISTINCT order_id) AS total_orders, sum(cents) AS cents, count(cents) AS priced
         FROM lines GROUP BY seller_id)
SELECT seller_id, seller_city, seller_state, total_orders,
       CAST((cents + 50) // 100 AS BIGINT) AS total_revenue,
       CAST(CAST((2 * cents + priced) // (2 * priced) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_item_price
FROM sold JOIN sellers USING (seller_id)
ORDER BY total_revenue DESC, seller_id
LIMIT 10

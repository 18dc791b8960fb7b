-- Product pairs most often bought together in one order.
WITH s AS (SELECT DISTINCT order_id, product_id FROM order_items),
pc AS (SELECT product_id, count(*) AS orders FROM s GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM s a JOIN s b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.orders_together::BIGINT AS orders_together,
       x.orders::BIGINT AS orders_a, y.orders::BIGINT AS orders_b
FROM pairs p JOIN pc x ON p.product_a = x.product_id JOIN pc y ON p.product_b = y.product_id
ORDER BY orders_together DESC, product_a, product_b LIMIT 100

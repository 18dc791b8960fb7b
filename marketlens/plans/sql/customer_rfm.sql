-- Recency, frequency and monetary value per person from delivered orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
ref AS (SELECT max(order_purchase_timestamp) AS t FROM order_headers),
g AS (SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase,
             count(DISTINCT o.order_id) AS frequency, coalesce(sum(p.paid), 0) AS monetary
      FROM o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN p ON o.order_id = p.order_id
      WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT customer_unique_id, last_purchase,
       ((epoch_us(ref.t) - epoch_us(last_purchase)) // 86400000000)::INTEGER AS recency_days,
       frequency::BIGINT AS frequency, monetary::DECIMAL(38,2) AS monetary
FROM g, ref

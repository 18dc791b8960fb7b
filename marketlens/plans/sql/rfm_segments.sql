-- Quintile scores for recency, frequency and spend, and the segment code.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
ref AS (SELECT max(order_purchase_timestamp) AS t FROM order_headers),
g AS (SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase,
             count(DISTINCT o.order_id) AS frequency, coalesce(sum(p.paid), 0) AS monetary
      FROM o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN p ON o.order_id = p.order_id
      WHERE o.order_status = 'delivered' GROUP BY 1),
r AS (SELECT customer_unique_id, (epoch_us(ref.t) - epoch_us(last_purchase)) // 86400000000 AS recency_days,
             frequency, monetary FROM g, ref),
s AS (SELECT customer_unique_id,
             ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id)::INTEGER AS r_score,
             ntile(5) OVER (ORDER BY frequency, customer_unique_id)::INTEGER AS f_score,
             ntile(5) OVER (ORDER BY monetary, customer_unique_id)::INTEGER AS m_score FROM r)
SELECT customer_unique_id, r_score, f_score, m_score, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS segment
FROM s

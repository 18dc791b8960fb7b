-- Late delivery rate per seller with at least 30 delivered orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
pr AS (SELECT DISTINCT i.seller_id, o.order_id, o.order_delivered_customer_date AS d, o.order_estimated_delivery_date AS e
       FROM i JOIN o ON i.order_id = o.order_id
       WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
         AND o.order_estimated_delivery_date IS NOT NULL),
g AS (SELECT seller_id, count(*)::HUGEINT AS orders, count(*) FILTER (WHERE d > e)::HUGEINT AS late FROM pr GROUP BY 1)
SELECT seller_id, orders::BIGINT AS orders, late::BIGINT AS late,
       (((20000 * late + orders) // (2 * orders))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS late_rate_percent
FROM g WHERE orders >= 30

-- Sellers with no item line in a delivered order.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
selling AS (SELECT DISTINCT i.seller_id FROM i JOIN o ON i.order_id = o.order_id WHERE o.order_status = 'delivered')
SELECT s.seller_id, s.seller_city, s.seller_state,
       EXISTS (SELECT 1 FROM i WHERE i.seller_id = s.seller_id) AS any_lines
FROM sellers s WHERE s.seller_id NOT IN (SELECT seller_id FROM selling)

-- Orders whose lifecycle times contradict each other or their status.
WITH o AS (SELECT DISTINCT * FROM order_headers),
f AS (
  SELECT 'approved_before_purchase' AS check_name, order_id FROM o WHERE order_approved_at < order_purchase_timestamp
  UNION ALL SELECT 'carrier_before_approved', order_id FROM o WHERE order_delivered_carrier_date < order_approved_at
  UNION ALL SELECT 'delivered_before_carrier', order_id FROM o WHERE order_delivered_customer_date < order_delivered_carrier_date
  UNION ALL SELECT 'delivered_before_purchase', order_id FROM o WHERE order_delivered_customer_date < order_purchase_timestamp
  UNION ALL SELECT 'delivered_without_date', order_id FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
  UNION ALL SELECT 'date_without_delivered', order_id FROM o WHERE order_delivered_customer_date IS NOT NULL AND order_status != 'delivered'
  UNION ALL SELECT 'estimate_before_purchase', order_id FROM o WHERE order_estimated_delivery_date < order_purchase_timestamp),
names AS (SELECT * FROM (VALUES ('approved_before_purchase'), ('carrier_before_approved'), ('delivered_before_carrier'),
                                ('delivered_before_purchase'), ('delivered_without_date'), ('date_without_delivered'),
                                ('estimate_before_purchase')) v(check_name))
SELECT n.check_name, count(DISTINCT f.order_id)::BIGINT AS orders, min(f.order_id) AS example_order_id
FROM names n LEFT JOIN f ON n.check_name = f.check_name
GROUP BY n.check_name

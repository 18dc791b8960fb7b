-- One wide row per distinct item line that has an order header.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_id, i.order_item_id::INTEGER AS order_item_id, i.product_id, i.seller_id, o.customer_id, o.order_status,
       o.order_purchase_timestamp, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       c.customer_state, s.seller_state, p.product_category_name, i.price, i.freight_value
FROM i JOIN o ON i.order_id = o.order_id
     LEFT JOIN customers c ON o.customer_id = c.customer_id
     LEFT JOIN sellers s ON i.seller_id = s.seller_id
     LEFT JOIN products p ON i.product_id = p.product_id

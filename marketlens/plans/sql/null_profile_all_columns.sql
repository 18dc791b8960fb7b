-- NULL count and percentage of every column of every table.
WITH c AS (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(customer_id))::HUGEINT AS null_rows FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(customer_unique_id))::HUGEINT AS null_rows FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(customer_zip_code_prefix))::HUGEINT AS null_rows FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'customer_city' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(customer_city))::HUGEINT AS null_rows FROM customers
  UNION ALL
  SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(customer_state))::HUGEINT AS null_rows FROM customers
  UNION ALL
  SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(seller_id))::HUGEINT AS null_rows FROM sellers
  UNION ALL
  SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(seller_zip_code_prefix))::HUGEINT AS null_rows FROM sellers
  UNION ALL
  SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(seller_city))::HUGEINT AS null_rows FROM sellers
  UNION ALL
  SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(seller_state))::HUGEINT AS null_rows FROM sellers
  UNION ALL
  SELECT 'products' AS table_name, 'product_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_id))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_category_name))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_name_length' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_name_length))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_description_length' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_description_length))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_photos_qty))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_weight_g))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_length_cm))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_height_cm))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_width_cm))::HUGEINT AS null_rows FROM products
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_id))::HUGEINT AS null_rows FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(customer_id))::HUGEINT AS null_rows FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_status' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_status))::HUGEINT AS null_rows FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_purchase_timestamp))::HUGEINT AS null_rows FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_approved_at))::HUGEINT AS null_rows FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_delivered_carrier_date))::HUGEINT AS null_rows FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_delivered_customer_date))::HUGEINT AS null_rows FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_estimated_delivery_date))::HUGEINT AS null_rows FROM order_headers
  UNION ALL
  SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_id))::HUGEINT AS null_rows FROM order_items
  UNION ALL
  SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_item_id))::HUGEINT AS null_rows FROM order_items
  UNION ALL
  SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_id))::HUGEINT AS null_rows FROM order_items
  UNION ALL
  SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(seller_id))::HUGEINT AS null_rows FROM order_items
  UNION ALL
  SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(shipping_limit_date))::HUGEINT AS null_rows FROM order_items
  UNION ALL
  SELECT 'order_items' AS table_name, 'price' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(price))::HUGEINT AS null_rows FROM order_items
  UNION ALL
  SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(freight_value))::HUGEINT AS null_rows FROM order_items
  UNION ALL
  SELECT 'payments' AS table_name, 'order_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_id))::HUGEINT AS null_rows FROM payments
  UNION ALL
  SELECT 'payments' AS table_name, 'payment_sequential' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(payment_sequential))::HUGEINT AS null_rows FROM payments
  UNION ALL
  SELECT 'payments' AS table_name, 'payment_type' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(payment_type))::HUGEINT AS null_rows FROM payments
  UNION ALL
  SELECT 'payments' AS table_name, 'payment_installments' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(payment_installments))::HUGEINT AS null_rows FROM payments
  UNION ALL
  SELECT 'payments' AS table_name, 'payment_value' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(payment_value))::HUGEINT AS null_rows FROM payments
  UNION ALL
  SELECT 'reviews' AS table_name, 'review_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(review_id))::HUGEINT AS null_rows FROM reviews
  UNION ALL
  SELECT 'reviews' AS table_name, 'order_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_id))::HUGEINT AS null_rows FROM reviews
  UNION ALL
  SELECT 'reviews' AS table_name, 'review_score' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(review_score))::HUGEINT AS null_rows FROM reviews
  UNION ALL
  SELECT 'reviews' AS table_name, 'review_comment_title' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(review_comment_title))::HUGEINT AS null_rows FROM reviews
  UNION ALL
  SELECT 'reviews' AS table_name, 'review_comment_message' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(review_comment_message))::HUGEINT AS null_rows FROM reviews
  UNION ALL
  SELECT 'reviews' AS table_name, 'review_creation_date' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(review_creation_date))::HUGEINT AS null_rows FROM reviews
  UNION ALL
  SELECT 'reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(review_answer_timestamp))::HUGEINT AS null_rows FROM reviews
  UNION ALL
  SELECT 'order_updates' AS table_name, 'update_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(update_id))::HUGEINT AS null_rows FROM order_updates
  UNION ALL
  SELECT 'order_updates' AS table_name, 'order_id' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_id))::HUGEINT AS null_rows FROM order_updates
  UNION ALL
  SELECT 'order_updates' AS table_name, 'order_status' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(order_status))::HUGEINT AS null_rows FROM order_updates
  UNION ALL
  SELECT 'order_updates' AS table_name, 'status_at' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(status_at))::HUGEINT AS null_rows FROM order_updates
  UNION ALL
  SELECT 'order_updates' AS table_name, 'ingested_at' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(ingested_at))::HUGEINT AS null_rows FROM order_updates
  UNION ALL
  SELECT 'order_updates' AS table_name, 'source_system' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(source_system))::HUGEINT AS null_rows FROM order_updates
  UNION ALL
  SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_category_name))::HUGEINT AS null_rows FROM category_names
  UNION ALL
  SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(product_category_name_english))::HUGEINT AS null_rows FROM category_names
  UNION ALL
  SELECT 'category_names' AS table_name, 'department' AS column_name, count(*)::HUGEINT AS total_rows, (count(*) - count(department))::HUGEINT AS null_rows FROM category_names
)
SELECT table_name, column_name, total_rows::BIGINT AS total_rows, null_rows::BIGINT AS null_rows,
       (((20000 * null_rows + total_rows) // (2 * nullif(total_rows, 0)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS null_percent
FROM c

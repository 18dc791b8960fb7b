-- First and last purchase and the number of months with purchases.
SELECT min(order_purchase_timestamp) AS earliest_order,
       max(order_purchase_timestamp) AS latest_order,
       count(DISTINCT date_trunc('month', order_purchase_timestamp))::BIGINT AS total_months
FROM order_headers

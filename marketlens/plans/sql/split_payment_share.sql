-- Monthly share of orders paid with more than one payment entry.
WITH o AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT DISTINCT * FROM payments),
po AS (SELECT order_id, count(*) AS entries, sum(payment_value) FILTER (WHERE payment_type = 'voucher') AS voucher
       FROM p GROUP BY order_id),
g AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT o.order_id)::HUGEINT AS orders,
             count(*) FILTER (WHERE po.entries >= 2)::HUGEINT AS split_orders, coalesce(sum(po.voucher), 0) AS voucher_value
      FROM o JOIN po ON o.order_id = po.order_id GROUP BY 1)
SELECT month, orders::BIGINT AS orders, split_orders::BIGINT AS split_orders,
       (((20000 * split_orders + orders) // (2 * orders))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS split_percent,
       voucher_value::DECIMAL(38,2) AS voucher_value
FROM g

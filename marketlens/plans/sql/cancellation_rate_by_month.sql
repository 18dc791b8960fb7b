-- Monthly share of orders canceled or unavailable.
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id)::HUGEINT AS orders,
             count(DISTINCT order_id) FILTER (WHERE order_status IN ('canceled', 'unavailable'))::HUGEINT AS canceled
      FROM o GROUP BY 1)
SELECT month, orders::BIGINT AS orders, canceled::BIGINT AS canceled,
       (((20000 * canceled + orders) // (2 * orders))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS cancel_rate_percent
FROM g

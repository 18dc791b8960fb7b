-- Mean hours in each order stage per purchase month, delivered orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
s AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
             (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp))::HUGEINT AS ap,
             (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at))::HUGEINT AS ca,
             (epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date))::HUGEINT AS tr
      FROM o WHERE order_status = 'delivered'),
g AS (SELECT month, count(*) AS orders,
             sum(ap) AS sa, count(ap)::HUGEINT * 3600000000 AS da,
             sum(ca) AS sc, count(ca)::HUGEINT * 3600000000 AS dc,
             sum(tr) AS st, count(tr)::HUGEINT * 3600000000 AS dt
      FROM s GROUP BY month)
SELECT month, orders::BIGINT AS orders,
       ((sign(sa) * ((20 * abs(sa) + da) // (2 * nullif(da, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS approve_hours,
       ((sign(sc) * ((20 * abs(sc) + dc) // (2 * nullif(dc, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS carrier_hours,
       ((sign(st) * ((20 * abs(st) + dt) // (2 * nullif(dt, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(38,1) AS transit_hours
FROM g

-- Lines handed to the carrier by the shipping deadline, per seller.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT i.seller_id, count(*)::HUGEINT AS lines,
             count(*) FILTER (WHERE o.order_delivered_carrier_date <= i.shipping_limit_date)::HUGEINT AS met,
             count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date)::HUGEINT AS missed
      FROM i JOIN o ON i.order_id = o.order_id
      WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY 1)
SELECT seller_id, lines::BIGINT AS lines, met::BIGINT AS met, missed::BIGINT AS missed,
       (((20000 * missed + lines) // (2 * lines))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS miss_rate_percent
FROM g

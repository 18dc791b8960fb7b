-- Share of delivered item lines and item revenue per category.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT pr.product_category_name, count(*)::HUGEINT AS lines, sum(i.price) AS revenue
      FROM i JOIN products pr ON i.product_id = pr.product_id JOIN o ON i.order_id = o.order_id
      WHERE o.order_status = 'delivered' GROUP BY 1),
t AS (SELECT sum(lines) AS tl, (sum(revenue) * 100)::HUGEINT AS tr FROM g)
SELECT product_category_name, lines::BIGINT AS lines,
       (((20000 * lines + tl) // (2 * tl))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS line_percent,
       revenue::DECIMAL(38,2) AS revenue,
       (((20000 * (revenue * 100)::HUGEINT + tr) // (2 * nullif(tr, 0)))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS revenue_percent
FROM g, t

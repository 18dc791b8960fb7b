-- Delivered item revenue per English category name and department.
WITH o AS (SELECT DISTINCT * FROM order_headers),
i AS (SELECT DISTINCT * FROM order_items)
SELECT CASE WHEN pr.product_category_name IS NOT NULL
            THEN coalesce(cn.product_category_name_english, pr.product_category_name) END AS category_en,
       cn.department, count(*)::BIGINT AS lines, sum(i.price)::DECIMAL(38,2) AS revenue
FROM i JOIN products pr ON i.product_id = pr.product_id JOIN o ON i.order_id = o.order_id
       LEFT JOIN category_names cn ON pr.product_category_name = cn.product_category_name
WHERE o.order_status = 'delivered'
GROUP BY 1, 2

-- Products with missing or impossible catalogue attributes, per category.
SELECT product_category_name, count(*)::BIGINT AS products,
       count(*) FILTER (WHERE product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL)::BIGINT AS missing_dimensions,
       count(*) FILTER (WHERE product_weight_g = 0)::BIGINT AS zero_weight,
       count(*) FILTER (WHERE product_photos_qty IS NULL OR product_photos_qty = 0)::BIGINT AS no_photos,
       max(product_length_cm::BIGINT * product_height_cm::BIGINT * product_width_cm::BIGINT)::BIGINT AS max_volume_cm3
FROM products
GROUP BY product_category_name

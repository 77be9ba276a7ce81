-- The products for which product_category_suggestions suggests a category.
WITH original AS (SELECT product_id FROM product_extracts QUALIFY extracted_on = min(extracted_on) OVER ())
SELECT product_id, nullif(trim(category), '') AS category,
       coalesce(trim(category) <> '', false) AND product_id NOT IN (FROM original) AS held_out
FROM raw_products
WHERE trim(name) <> ''

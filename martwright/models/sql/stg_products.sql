SELECT product_id, trim(name) AS product_name, trim(category) AS category, unit_price, stock
FROM raw_products

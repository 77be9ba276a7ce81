SELECT *, CASE WHEN name IS NULL OR category IS NULL OR unit_price IS NULL OR stock IS NULL THEN 'missing_value'
               WHEN unit_price <= 0 OR stock < 0 THEN 'out_of_range' END AS reason
FROM raw_products

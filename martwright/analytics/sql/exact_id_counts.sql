-- The counts of which approx_heavy_hitters finds the greatest.
SELECT 'product' AS dimension, product_id AS key_id, count(*) AS row_count
FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'customer', customer_id, count(*) FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY ALL

SELECT *, CASE WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
                    OR unit_price IS NULL THEN 'missing_value'
               WHEN count(*) OVER (PARTITION BY item_id) > 1 THEN 'duplicate_id'
               WHEN quantity <= 0 OR unit_price <= 0 THEN 'out_of_range' END AS reason
FROM (SELECT DISTINCT * FROM raw_order_items)

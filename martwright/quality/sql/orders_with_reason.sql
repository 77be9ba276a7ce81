SELECT *, CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL
                    OR total_amount IS NULL THEN 'missing_value'
               WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_id'
               WHEN status NOT IN ('delivered', 'shipped', 'pending', 'cancelled') THEN 'invalid_status' END AS reason
FROM (SELECT DISTINCT * FROM raw_orders)

SELECT DISTINCT *, order_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
                   AND coalesce(status IN ('delivered', 'shipped', 'pending', 'cancelled'), false) AS accepted
FROM raw_orders

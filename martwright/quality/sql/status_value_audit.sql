SELECT status, trim(status) AS staged_status, count(*) AS landed_rows, count(order_id) AS staged_rows,
       coalesce(status IN ('delivered', 'shipped', 'pending', 'cancelled'), true) AS passes_landing,
       coalesce(trim(status) IN ('delivered', 'shipped', 'pending', 'cancelled'), true) AS passes_staging
FROM (SELECT DISTINCT * FROM raw_orders)
GROUP BY status

SELECT date_trunc('hour', exported_at) AS export_hour, count(*) AS row_count,
       count(*) - count(DISTINCT update_id) AS copies,
       count(DISTINCT update_id)
           FILTER (order_id IS NULL OR customer_id IS NULL OR status IS NULL OR total_amount IS NULL) AS missing_count,
       count(DISTINCT update_id)
           FILTER (status NOT IN ('delivered', 'shipped', 'pending', 'cancelled')) AS invalid_count,
       count(DISTINCT update_id) FILTER (exported_at > changed_at + INTERVAL 24 HOURS) AS late_count,
       if(missing_count = 0 AND invalid_count = 0, 'pass', 'fail') AS outcome
FROM order_updates
GROUP BY export_hour

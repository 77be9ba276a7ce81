SELECT date_trunc('hour', changed_at) - to_hours(earlier) AS window_start, trim(status) AS status,
       count(*) AS updates, coalesce(sum(total_amount), 0) AS amount
FROM (SELECT DISTINCT *, unnest(range(6)) AS earlier FROM order_updates)
WHERE order_id IS NOT NULL AND exported_at <= changed_at + INTERVAL 24 HOURS
GROUP BY 1, 2

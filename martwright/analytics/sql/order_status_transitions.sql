WITH entries AS (
    SELECT * FROM (SELECT DISTINCT update_id, order_id, trim(status) AS status, changed_at FROM order_updates)
    WHERE order_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)
), moves AS (
    SELECT lag(status) OVER history AS from_status, status AS to_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER history)) / 3600000000 AS took
    FROM entries WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(took) AS mean_hours,
       list_sort(list(took))[(9 * count(*) + 9) // 10] AS p90_hours
FROM moves WHERE from_status IS NOT NULL
GROUP BY ALL

WITH dated AS (SELECT * FROM {stg_orders} WHERE order_date IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM dated
), counts AS (
    SELECT order_date, count(DISTINCT order_id) AS order_count
    FROM calendar LEFT JOIN dated USING (order_date) GROUP BY order_date
), compared AS (
    SELECT *, (lag(order_count, 7) OVER by_day + lag(order_count, 14) OVER by_day
               + lag(order_count, 21) OVER by_day + lag(order_count, 28) OVER by_day) / 4 AS baseline
    FROM counts WINDOW by_day AS (ORDER BY order_date)
)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN order_count < baseline / 2 THEN 'low'
               WHEN order_count > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared

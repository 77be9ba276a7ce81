WITH days AS (
    SELECT order_date, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS customers,
           coalesce(sum(line_total), 0) AS revenue
    FROM {sales} WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT *, sum(revenue) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date) AS revenue_month_to_date
FROM days

-- What approx_active_customers estimates.
SELECT ['month_category', 'month', 'category', 'all'][grouping(order_month, category) + 1] AS grain,
       order_month, category, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, * FROM {sales})
WHERE order_month IS NOT NULL
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0

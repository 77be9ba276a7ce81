SELECT grouping(order_month, country, category)::INTEGER AS rolled_up, order_month, country, category,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(line_total), 0) AS total_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {sales})
GROUP BY CUBE (order_month, country, category)
HAVING count(*) > 0

SELECT 'orders_by_status' AS chart, position, status AS label, nb_orders::DECIMAL(38, 2) AS value
FROM {dashboard_status_table}
UNION ALL SELECT 'revenue_by_category', position, category, total_revenue FROM {dashboard_category_table}
UNION ALL SELECT 'revenue_by_customer', position, customer_name, total_revenue FROM {dashboard_top_customers}

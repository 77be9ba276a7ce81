SELECT 'mart_revenue_by_customer' AS mart, count(*) AS row_count, sum(total_revenue) AS amount
FROM {mart_revenue_by_customer}
UNION ALL SELECT 'mart_revenue_by_category', count(*), sum(total_revenue) FROM {mart_revenue_by_category}
UNION ALL SELECT 'mart_orders_summary', count(*), sum(revenue) FROM {mart_orders_summary}

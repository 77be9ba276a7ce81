WITH current_lines AS MATERIALIZED {lines_after_updates}
SELECT 'mart_revenue_by_customer' AS mart, customer_id::VARCHAR AS group_key, count(DISTINCT order_id) AS order_count,
       NULL::BIGINT AS units_sold, sum(line_total) AS revenue
FROM current_lines WHERE status <> 'cancelled' GROUP BY customer_id
UNION ALL
SELECT 'mart_revenue_by_category', category, count(DISTINCT order_id), sum(quantity)::BIGINT, sum(line_total)
FROM current_lines WHERE status <> 'cancelled' GROUP BY category
UNION ALL
SELECT 'mart_orders_summary', status, count(DISTINCT order_id), NULL, sum(line_total) FROM current_lines GROUP BY status

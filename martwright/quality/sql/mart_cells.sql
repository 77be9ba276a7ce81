-- One row per mart row and column other than the key, with the cell as text.
WITH mart_rows(mart, key_value, revenue, names, cells) AS (
    SELECT 'mart_revenue_by_customer', customer_id::VARCHAR, total_revenue,
           ['customer_name', 'country', 'total_orders', 'total_revenue', 'avg_order_value'],
           [customer_name, country, total_orders::VARCHAR, total_revenue::VARCHAR, avg_order_value::VARCHAR]
    FROM {mart_revenue_by_customer}
    UNION ALL
    SELECT 'mart_revenue_by_category', category, total_revenue, ['total_orders', 'units_sold', 'total_revenue'],
           [total_orders::VARCHAR, units_sold::VARCHAR, total_revenue::VARCHAR]
    FROM {mart_revenue_by_category}
    UNION ALL
    SELECT 'mart_orders_summary', status, revenue, ['nb_orders', 'revenue'], [nb_orders::VARCHAR, revenue::VARCHAR]
    FROM {mart_orders_summary}
)
SELECT mart, key_value, revenue, generate_subscripts(names, 1) AS place, unnest(names) AS name, unnest(cells) AS cell
FROM mart_rows

WITH by_customer AS (SELECT 'mart_revenue_by_customer' AS mart, * FROM {mart_revenue_by_customer}),
by_category AS (SELECT 'mart_revenue_by_category' AS mart, * FROM {mart_revenue_by_category}),
by_status AS (SELECT 'mart_orders_summary' AS mart, * FROM {mart_orders_summary}),
numbers(dataset, column_name, value) AS (
    SELECT 'mart_revenue_by_customer', unnest(['*', 'total_revenue']), unnest([count(*), min(total_revenue)::DOUBLE])
    FROM by_customer
    UNION ALL
    SELECT 'mart_revenue_by_category', unnest(['*', 'total_revenue', 'units_sold']),
           unnest([count(*), min(total_revenue)::DOUBLE, min(units_sold)])
    FROM by_category
    UNION ALL
    SELECT 'mart_orders_summary', unnest(['*', 'nb_orders']), unnest([count(*), min(nb_orders)]) FROM by_status
), measured AS (
    SELECT dataset, if(column_name = '*', 'row_count', 'min') AS metric, column_name,
           dataset || if(column_name = '*', ' has rows', '.' || column_name || ' is positive') AS check_name, value
    FROM numbers
), cells(dataset, column_name, cell) AS (
    SELECT mart, unnest(['customer_id', 'customer_name']), unnest([customer_id::VARCHAR, customer_name])
    FROM by_customer
    UNION ALL
    SELECT mart, 'category', category FROM by_category
    UNION ALL
    SELECT mart, 'status', status FROM by_status
), checked_columns(dataset, column_name, is_key) AS (
    VALUES ('mart_revenue_by_customer', 'customer_id', true), ('mart_revenue_by_customer', 'customer_name', false),
           ('mart_revenue_by_category', 'category', true), ('mart_orders_summary', 'status', true)
)
SELECT * FROM {check_outcomes}

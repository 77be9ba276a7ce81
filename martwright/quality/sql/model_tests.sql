WITH measured(dataset, metric, column_name, check_name, value) AS (
    SELECT 'stg_orders', 'accepted_values', 'status', '', count(DISTINCT status)::DOUBLE
    FROM {stg_orders} WHERE status NOT IN ('delivered', 'shipped', 'pending', 'cancelled')
), cells(dataset, column_name, cell) AS (
    SELECT 'orders', 'order_id', order_id::VARCHAR FROM (SELECT DISTINCT * FROM raw_orders)
    UNION ALL
    SELECT 'order_items', 'item_id', item_id::VARCHAR FROM (SELECT DISTINCT * FROM raw_order_items)
    UNION ALL
    SELECT 'customers', 'customer_id', customer_id::VARCHAR FROM raw_customers
    UNION ALL
    SELECT 'products', 'product_id', product_id::VARCHAR FROM raw_products
    UNION ALL
    SELECT 'stg_orders', unnest(['order_id', 'customer_id', 'status', 'total_amount']),
           unnest([order_id::VARCHAR, customer_id::VARCHAR, status, total_amount::VARCHAR])
    FROM {stg_orders}
    UNION ALL
    SELECT 'stg_order_items', unnest(['item_id', 'order_id', 'product_id', 'quantity']),
           unnest([item_id, order_id, product_id, quantity])::VARCHAR
    FROM {stg_order_items}
    UNION ALL
    SELECT 'stg_customers', unnest(['customer_id', 'email']), unnest([customer_id::VARCHAR, email])
    FROM {stg_customers}
    UNION ALL
    SELECT 'stg_products', unnest(['product_id', 'product_name']), unnest([product_id::VARCHAR, product_name])
    FROM {stg_products}
    UNION ALL
    SELECT 'mart_revenue_by_customer', unnest(['customer_id', 'customer_name', 'total_revenue']),
           unnest([customer_id::VARCHAR, customer_name, total_revenue::VARCHAR])
    FROM {mart_revenue_by_customer}
    UNION ALL
    SELECT 'mart_revenue_by_category', unnest(['category', 'total_revenue']),
           unnest([category, total_revenue::VARCHAR])
    FROM {mart_revenue_by_category}
    UNION ALL
    SELECT 'mart_orders_summary', unnest(['status', 'nb_orders']), unnest([status, nb_orders::VARCHAR])
    FROM {mart_orders_summary}
), checked_columns(dataset, column_name, is_key) AS (
    VALUES ('orders', 'order_id', true), ('order_items', 'item_id', true),
           ('customers', 'customer_id', true), ('products', 'product_id', true),
           ('stg_orders', 'order_id', true), ('stg_orders', 'customer_id', false),
           ('stg_orders', 'status', false), ('stg_orders', 'total_amount', false),
           ('stg_order_items', 'item_id', true), ('stg_order_items', 'order_id', false),
           ('stg_order_items', 'product_id', false), ('stg_order_items', 'quantity', false),
           ('stg_customers', 'customer_id', true), ('stg_customers', 'email', true),
           ('stg_products', 'product_id', true), ('stg_products', 'product_name', false),
           ('mart_revenue_by_customer', 'customer_id', true), ('mart_revenue_by_customer', 'customer_name', false),
           ('mart_revenue_by_customer', 'total_revenue', false),
           ('mart_revenue_by_category', 'category', true), ('mart_revenue_by_category', 'total_revenue', false),
           ('mart_orders_summary', 'status', true), ('mart_orders_summary', 'nb_orders', false)
)
SELECT dataset, column_name,
       CASE metric WHEN 'missing_count' THEN 'not_null' WHEN 'duplicate_count' THEN 'unique' ELSE metric END AS test,
       value::BIGINT AS failures, outcome
FROM {check_outcomes}

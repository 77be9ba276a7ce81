WITH landed_orders AS (SELECT DISTINCT * FROM raw_orders),
landed_items AS (SELECT DISTINCT * FROM raw_order_items),
measured(dataset, metric, column_name, check_name, value) AS (
    SELECT 'orders', 'row_count', '*', 'orders has rows', count(*)::DOUBLE FROM landed_orders
    UNION ALL
    SELECT 'order_items', 'row_count', '*', 'order_items has rows', count(*) FROM landed_items
    UNION ALL
    SELECT 'customers', 'row_count', '*', 'customers has rows', count(*) FROM raw_customers
    UNION ALL
    SELECT 'products', 'row_count', '*', 'products has rows', count(*) FROM raw_products
    UNION ALL
    SELECT 'orders', 'invalid_count', 'status', 'orders.status is an accepted value', count(*)
    FROM landed_orders WHERE status NOT IN ('delivered', 'shipped', 'pending', 'cancelled')
), cells(dataset, column_name, cell) AS (
    SELECT 'orders', unnest(['order_id', 'customer_id', 'status', 'total_amount']),
           unnest([order_id::VARCHAR, customer_id::VARCHAR, status, total_amount::VARCHAR])
    FROM landed_orders
    UNION ALL
    SELECT 'order_items', unnest(['item_id', 'order_id', 'quantity']), unnest([item_id, order_id, quantity])::VARCHAR
    FROM landed_items
    UNION ALL
    SELECT 'customers', unnest(['customer_id', 'email']), unnest([customer_id::VARCHAR, email]) FROM raw_customers
    UNION ALL
    SELECT 'products', 'product_id', product_id::VARCHAR FROM raw_products
), checked_columns(dataset, column_name, is_key) AS (
    VALUES ('orders', 'order_id', true), ('orders', 'customer_id', false), ('orders', 'status', false),
           ('orders', 'total_amount', false), ('order_items', 'item_id', true), ('order_items', 'order_id', false),
           ('order_items', 'quantity', false), ('customers', 'customer_id', true), ('customers', 'email', false),
           ('products', 'product_id', true)
)
SELECT * FROM {check_outcomes}

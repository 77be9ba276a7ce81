-- Each row as a map of its tested columns, of which the first is its key.
WITH records(dataset, tested) AS (
    SELECT 'orders', MAP {'order_id': order_id::VARCHAR} FROM (SELECT DISTINCT * FROM raw_orders)
    UNION ALL
    SELECT 'order_items', MAP {'item_id': item_id::VARCHAR} FROM (SELECT DISTINCT * FROM raw_order_items)
    UNION ALL
    SELECT 'customers', MAP {'customer_id': customer_id::VARCHAR} FROM raw_customers
    UNION ALL
    SELECT 'products', MAP {'product_id': product_id::VARCHAR} FROM raw_products
    UNION ALL
    SELECT 'stg_orders', MAP {'order_id': order_id::VARCHAR, 'customer_id': customer_id::VARCHAR, 'status': status,
                              'total_amount': total_amount::VARCHAR}
    FROM {stg_orders}
    UNION ALL
    SELECT 'stg_order_items', MAP {'item_id': item_id::VARCHAR, 'order_id': order_id::VARCHAR,
                                   'product_id': product_id::VARCHAR, 'quantity': quantity::VARCHAR}
    FROM {stg_order_items}
    UNION ALL
    SELECT 'stg_customers', MAP {'customer_id': customer_id::VARCHAR, 'email': email} FROM {stg_customers}
    UNION ALL
    SELECT 'stg_products', MAP {'product_id': product_id::VARCHAR, 'product_name': product_name} FROM {stg_products}
    UNION ALL
    SELECT 'mart_revenue_by_customer', MAP {'customer_id': customer_id::VARCHAR, 'customer_name': customer_name,
                                            'total_revenue': total_revenue::VARCHAR}
    FROM {mart_revenue_by_customer}
    UNION ALL
    SELECT 'mart_revenue_by_category', MAP {'category': category, 'total_revenue': total_revenue::VARCHAR}
    FROM {mart_revenue_by_category}
    UNION ALL
    SELECT 'mart_orders_summary', MAP {'status': status, 'nb_orders': nb_orders::VARCHAR} FROM {mart_orders_summary}
), cells AS (
    SELECT dataset, map_keys(tested)[1] AS key_name, map_values(tested)[1] AS key_value,
           unnest(map_keys(tested)) AS column_name, unnest(map_values(tested)) AS cell
    FROM records
)
SELECT dataset, column_name, 'not_null' AS test, key_value AS record, count(*) AS row_count
FROM cells WHERE cell IS NULL GROUP BY ALL
UNION ALL
SELECT dataset, column_name, 'unique', cell, count(*)
FROM cells WHERE column_name IN (key_name, 'email') AND cell IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT dataset, column_name, 'accepted_values', cell, count(*)
FROM cells
WHERE dataset = 'stg_orders' AND column_name = 'status' AND cell NOT IN ('delivered', 'shipped', 'pending', 'cancelled')
GROUP BY ALL

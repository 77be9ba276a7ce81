-- Every source row as a list of texts.
SELECT 'orders' AS table_name, [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
UNION ALL SELECT 'order_items', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
UNION ALL SELECT 'customers', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
UNION ALL SELECT 'products', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)

SELECT mart AS table_name, row_count, amount FROM {mart_totals}
UNION ALL SELECT 'orders', count(*), sum(total_amount) FROM (SELECT DISTINCT * FROM raw_orders)
UNION ALL SELECT 'order_items', count(*), sum(unit_price) FROM (SELECT DISTINCT * FROM raw_order_items)
UNION ALL SELECT 'customers', count(*), NULL FROM raw_customers
UNION ALL SELECT 'products', count(*), sum(unit_price) FROM raw_products

SELECT mart AS model, 'analytics' AS layer, 'table' AS materialized, row_count, amount AS revenue FROM {mart_totals}
UNION ALL SELECT 'int_orders_enriched', 'int', 'view', count(*), sum(line_total) FROM {int_orders_enriched}
UNION ALL SELECT 'stg_orders', 'stg', 'view', count(*), NULL FROM {stg_orders}
UNION ALL SELECT 'stg_order_items', 'stg', 'view', count(*), sum(line_total) FROM {stg_order_items}
UNION ALL SELECT 'stg_customers', 'stg', 'view', count(*), NULL FROM {stg_customers}
UNION ALL SELECT 'stg_products', 'stg', 'view', count(*), NULL FROM {stg_products}

WITH measured(dataset, metric, column_name, check_name, value) AS (
    SELECT 'customers', 'row_count', '*', 'customers has rows', count(*)::DOUBLE FROM raw_customers
    UNION ALL
    SELECT 'products', 'row_count', '*', 'products has rows', count(*) FROM raw_products
    UNION ALL
    SELECT 'products', 'min', 'unit_price', 'products.unit_price is positive', min(unit_price) FROM raw_products
    UNION ALL
    SELECT 'products', 'min', 'stock', 'products.stock is not negative', min(stock) FROM raw_products
), cells(dataset, column_name, cell) AS (
    SELECT 'customers', unnest(['customer_id', 'email', 'first_name', 'country']),
           unnest([customer_id::VARCHAR, email, first_name, country])
    FROM raw_customers
    UNION ALL
    SELECT 'products', unnest(['product_id', 'name']), unnest([product_id::VARCHAR, name]) FROM raw_products
), checked_columns(dataset, column_name, is_key) AS (
    VALUES ('customers', 'customer_id', true), ('customers', 'email', true), ('customers', 'first_name', false),
           ('customers', 'country', false), ('products', 'product_id', true), ('products', 'name', false)
)
SELECT * FROM {check_outcomes}

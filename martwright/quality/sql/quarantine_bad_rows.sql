SELECT * FROM (
    SELECT 'orders' AS table_name, order_id AS row_id, reason FROM {orders_with_reason}
    UNION ALL SELECT 'order_items', item_id, reason FROM {order_items_with_reason}
    UNION ALL SELECT 'customers', customer_id, reason FROM {customers_with_reason}
    UNION ALL SELECT 'products', product_id, reason FROM {products_with_reason}
)
WHERE reason IS NOT NULL

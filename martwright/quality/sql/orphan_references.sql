WITH staged_orders AS {stg_orders}, staged_items AS {stg_order_items}
SELECT problem, reference_id, count(*) AS row_count
FROM (
    SELECT 'unknown_customer' AS problem, customer_id AS reference_id
    FROM staged_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'unknown_order', order_id FROM staged_items ANTI JOIN staged_orders USING (order_id)
    UNION ALL SELECT 'unknown_product', product_id FROM staged_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'order_without_items', order_id FROM staged_orders ANTI JOIN staged_items USING (order_id)
)
GROUP BY ALL

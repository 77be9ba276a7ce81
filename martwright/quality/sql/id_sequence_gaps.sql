WITH ids(table_name, id) AS (
    SELECT 'raw_orders', order_id FROM raw_orders
    UNION SELECT 'raw_order_items', item_id FROM raw_order_items
    UNION SELECT 'order_updates', update_id FROM order_updates
    UNION SELECT 'order_item_updates', update_id FROM order_item_updates
), neighbours AS (
    SELECT table_name, id::HUGEINT AS id, lead(id) OVER (PARTITION BY table_name ORDER BY id) AS next_id FROM ids
)
SELECT table_name, (id + 1)::BIGINT AS first_missing, next_id - 1 AS last_missing,
       (next_id - id - 1)::DECIMAL(20, 0) AS missing_ids
FROM neighbours
WHERE next_id > id + 1

WITH merged_orders AS {orders_upsert}, merged_items AS {order_items_merge}
SELECT * FROM (
    WITH raw_orders AS (SELECT * EXCLUDE (update_id) FROM merged_orders),
         raw_order_items AS (SELECT * EXCLUDE (update_id) FROM merged_items)
    SELECT * FROM {int_orders_enriched}
)

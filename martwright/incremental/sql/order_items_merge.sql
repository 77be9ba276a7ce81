WITH latest AS (
    SELECT * FROM order_item_updates WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT item_id, order_id, product_id, quantity, unit_price, update_id FROM latest WHERE is_deleted IS NOT TRUE
UNION ALL
SELECT DISTINCT *, NULL FROM raw_order_items ANTI JOIN latest USING (item_id) WHERE item_id IS NOT NULL

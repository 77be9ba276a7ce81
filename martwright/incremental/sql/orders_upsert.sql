WITH latest AS (
    SELECT * FROM order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT order_id, customer_id, order_date, status, total_amount, update_id FROM latest
UNION ALL
SELECT DISTINCT *, NULL FROM raw_orders ANTI JOIN latest USING (order_id) WHERE order_id IS NOT NULL

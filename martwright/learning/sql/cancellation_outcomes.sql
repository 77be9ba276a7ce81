-- The orders that cancellation_risk scores, and what became of them.
SELECT order_id, status = 'cancelled' AS cancelled
FROM {stg_orders}
QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND status IS NOT NULL AND order_date >= '2025-10-01'

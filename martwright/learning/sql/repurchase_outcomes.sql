-- The customers that repurchase_likelihood scores, and whether they did order again.
SELECT customer_id, count(DISTINCT order_id) FILTER (order_date < '2025-10-01') AS past_orders,
       bool_or(order_date - DATE '2025-10-01' BETWEEN 0 AND 89) AS ordered_again
FROM {stg_orders}
WHERE status <> 'cancelled' AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
HAVING past_orders > 0

SELECT trim(status) AS status, count(*) AS nb_orders, coalesce(sum(total_amount), 0) AS amount
FROM {orders_upsert}
WHERE update_id IS NOT NULL
GROUP BY trim(status)

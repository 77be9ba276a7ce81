SELECT customer_id, customer_name, country, count(DISTINCT order_id) AS total_orders,
       sum(line_total) AS total_revenue, sum(line_total)::DOUBLE / count(line_total) AS avg_order_value
FROM {lines_after_updates}
WHERE status <> 'cancelled'
GROUP BY ALL

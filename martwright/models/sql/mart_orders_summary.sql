SELECT status, count(DISTINCT order_id) AS nb_orders, sum(line_total) AS revenue
FROM {int_orders_enriched}
GROUP BY ALL

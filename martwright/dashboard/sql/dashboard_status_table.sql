SELECT row_number() OVER (ORDER BY nb_orders DESC, status NULLS LAST) AS position, * FROM {mart_orders_summary}

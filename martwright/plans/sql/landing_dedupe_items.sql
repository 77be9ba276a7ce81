SELECT *, count(*) AS copies FROM raw_order_items GROUP BY ALL

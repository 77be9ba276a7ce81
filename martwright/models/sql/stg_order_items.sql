SELECT *, CAST(quantity * unit_price AS DECIMAL(18, 2)) AS line_total
FROM (SELECT DISTINCT * FROM raw_order_items)
WHERE item_id IS NOT NULL

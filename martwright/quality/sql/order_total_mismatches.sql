SELECT order_id, total_amount, coalesce(item_rows, 0) AS item_rows, items_total,
       total_amount - items_total AS difference
FROM {stg_orders}
LEFT JOIN (SELECT order_id, count(*) AS item_rows, sum(line_total) AS items_total FROM {stg_order_items} GROUP BY ALL)
    USING (order_id)
WHERE total_amount IS NULL OR items_total IS NULL OR total_amount <> items_total

WITH items AS {stg_order_items},
usual AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS usual_price
    FROM items WHERE unit_price > 0 GROUP BY product_id
)
SELECT item_id, order_id, product_id, unit_price, usual_price,
       CASE WHEN unit_price <= 0 THEN 'not_positive' WHEN unit_price > 5 * usual_price THEN 'too_high'
            WHEN 5 * unit_price < usual_price THEN 'too_low' END AS anomaly
FROM items LEFT JOIN usual USING (product_id)
WHERE anomaly IS NOT NULL

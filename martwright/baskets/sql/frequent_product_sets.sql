WITH RECURSIVE contents AS {basket_contents},
occurrences(order_id, product_ids, last_id, set_size) AS (
    SELECT order_id, product_id::VARCHAR, product_id, 1 FROM contents
    UNION ALL
    SELECT order_id, product_ids || ',' || product_id, product_id, set_size + 1
    FROM occurrences JOIN contents USING (order_id)
    WHERE product_id > last_id
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 20
)
SELECT product_ids, set_size, count(*) AS baskets FROM occurrences WHERE set_size > 1 GROUP BY ALL

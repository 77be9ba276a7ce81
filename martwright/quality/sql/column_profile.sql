WITH names(table_name, column_names) AS (
    VALUES ('orders', ['order_id', 'customer_id', 'order_date', 'status', 'total_amount']),
           ('order_items', ['item_id', 'order_id', 'product_id', 'quantity', 'unit_price']),
           ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'country', 'created_at']),
           ('products', ['product_id', 'name', 'category', 'unit_price', 'stock'])
), listed AS (
    SELECT table_name, unnest(column_names) AS column_name, generate_subscripts(column_names, 1) AS place FROM names
), kinds AS (
    SELECT *, column_name IN ('total_amount', 'unit_price', 'quantity', 'stock') AS is_amount,
           NOT is_amount AND column_name NOT LIKE '%_id' AND column_name <> 'created_at' AS is_text
    FROM listed
), all_cells AS (
    SELECT table_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place, 1 AS present FROM {source_cells}
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       min(if(is_amount, cell, NULL)::DECIMAL(12, 2)) AS min_value,
       max(if(is_amount, cell, NULL)::DECIMAL(12, 2)) AS max_value,
       if(is_text, max(length(cell)), NULL)::INTEGER AS max_length,
       if(is_text, count(*) FILTER (cell <> trim(cell)), NULL) AS padded_count
FROM kinds LEFT JOIN all_cells USING (table_name, place)
GROUP BY table_name, column_name, is_text

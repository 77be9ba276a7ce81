WITH tables(table_name, text_places) AS (
    VALUES ('orders', [3, 4]), ('order_items', []), ('customers', [2, 3, 4, 5]), ('products', [2, 3])
)
SELECT table_name, count(cells) AS row_count, coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       coalesce(sum(length(array_to_string(list_select(cells, text_places), ''))), 0)::BIGINT AS text_chars,
       0::BIGINT AS rows_differing
FROM tables LEFT JOIN {source_cells} USING (table_name)
GROUP BY table_name

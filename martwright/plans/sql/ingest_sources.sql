SELECT table_name, count(cells) AS rows_read, count(DISTINCT cells) AS rows_loaded,
       count(DISTINCT cells) FILTER (list_count(cells) < len(cells)) AS rows_with_null
FROM (VALUES ('orders'), ('order_items'), ('customers'), ('products')) tables(table_name)
LEFT JOIN {source_cells} USING (table_name)
GROUP BY table_name

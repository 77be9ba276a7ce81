WITH parsed AS (
    SELECT file_name, problem, 3 - list_count([order_id, customer_id, total_amount]) AS nulls,
           row_number() OVER (PARTITION BY problem, order_id, customer_id, order_date, status, total_amount ORDER BY file_name) AS copy_no
    FROM {csv_read_orders}
    UNION ALL
    SELECT file_name, problem, 5 - list_count([item_id, order_id, product_id, quantity, unit_price]),
           row_number() OVER (PARTITION BY problem, item_id, order_id, product_id, quantity, unit_price ORDER BY file_name)
    FROM {csv_read_order_items}
)
SELECT file_name, count(copy_no) AS data_lines, count(problem) AS rejected_lines,
       count(*) FILTER (problem IS NULL AND copy_no > 1) AS copies, count(*) FILTER (problem IS NULL AND copy_no = 1) AS rows_loaded,
       coalesce(sum(nulls) FILTER (problem IS NULL AND copy_no = 1), 0)::BIGINT AS null_numbers
FROM (SELECT DISTINCT file_name FROM csv_lines WHERE regexp_matches(file_name, '^(orders|order_items)/'))
LEFT JOIN parsed USING (file_name)
GROUP BY file_name

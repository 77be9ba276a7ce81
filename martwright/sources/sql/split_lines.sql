-- The lines of order and item files, with their unquoted cells; null cells where the quoting is broken.
SELECT file_name, split_part(file_name, '/', 1) AS entity, line_no, line_text,
       CASE WHEN body <> '' AND regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                  FOR cell IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS cells
FROM (SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS body FROM csv_lines)
WHERE starts_with(file_name, 'orders/') OR starts_with(file_name, 'order_items/')

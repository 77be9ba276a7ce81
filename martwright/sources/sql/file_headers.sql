WITH files AS (
    SELECT file_name, entity, count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines,
           coalesce(any_value(cells) FILTER (line_no = 1), []) AS header
    FROM {split_lines} GROUP BY ALL
), named AS (
    SELECT *, [lower(regexp_replace(cell, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'))
               FOR cell IN header] AS names,
           if(entity = 'orders', ['order_id', 'customer_id', 'order_date', 'status', 'total_amount'],
              ['item_id', 'order_id', 'product_id', 'quantity', 'unit_price']) AS expected
    FROM files
)
SELECT *, list_has_all(names, expected) AND len(names) = len(list_distinct(names)) AS usable FROM named

WITH typed AS (
    SELECT *, try_cast(regexp_extract(cell[1], '^ *(-?\d+)(\.0)? *$', 1) AS BIGINT) AS item_id,
           try_cast(regexp_extract(cell[2], '^ *(-?\d+)(\.0)? *$', 1) AS BIGINT) AS order_id,
           try_cast(regexp_extract(cell[3], '^ *(-?\d+)(\.0)? *$', 1) AS BIGINT) AS product_id,
           try_cast(regexp_extract(cell[4], '^ *(-?\d+)(\.0)? *$', 1) AS INTEGER) AS quantity,
           try_cast(regexp_extract(cell[5], '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)) AS unit_price
    FROM {declared_cells} WHERE entity = 'order_items'
), screened AS (
    SELECT *, coalesce(layout, if(list_count(cell) > list_count([item_id, order_id, product_id, quantity, unit_price]),
                                  'value', NULL)) AS problem
    FROM typed
)
SELECT file_name, line_no,
       if(problem IS NULL, COLUMNS(['item_id', 'order_id', 'product_id', 'quantity', 'unit_price']), NULL), problem
FROM screened

WITH typed AS (
    SELECT *, try_cast(regexp_extract(cell[1], '^ *(-?\d+)(\.0)? *$', 1) AS BIGINT) AS order_id,
           try_cast(regexp_extract(cell[2], '^ *(-?\d+)(\.0)? *$', 1) AS BIGINT) AS customer_id,
           cell[3] AS order_date, cell[4] AS status,
           try_cast(regexp_extract(cell[5], '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)) AS total_amount
    FROM {declared_cells} WHERE entity = 'orders'
), screened AS (
    SELECT *, coalesce(layout, if(list_count([cell[1], cell[2], cell[5]])
                                  > list_count([order_id, customer_id, total_amount]), 'value', NULL)) AS problem
    FROM typed
)
SELECT file_name, line_no,
       if(problem IS NULL, COLUMNS(['order_id', 'customer_id', 'order_date', 'status', 'total_amount']), NULL), problem
FROM screened

WITH screened_orders AS {orders_with_reason}, screened_items AS {order_items_with_reason},
     screened_customers AS {customers_with_reason}, screened_products AS {products_with_reason},
of_kept_rows AS (
    WITH raw_orders AS (SELECT * EXCLUDE (reason) FROM screened_orders WHERE reason IS NULL),
         raw_order_items AS (SELECT * EXCLUDE (reason) FROM screened_items WHERE reason IS NULL),
         raw_customers AS (SELECT * EXCLUDE (reason) FROM screened_customers WHERE reason IS NULL),
         raw_products AS (SELECT * EXCLUDE (reason) FROM screened_products WHERE reason IS NULL)
    SELECT * FROM {mart_cells}
), compared AS (
    SELECT mart, key_value, place, name,
           CASE WHEN bool_and(is_after) THEN 'added' WHEN bool_or(is_after) THEN 'changed' ELSE 'removed' END
               AS difference,
           max(cell) FILTER (is_after) IS DISTINCT FROM max(cell) FILTER (NOT is_after) AS differs,
           max(revenue) FILTER (NOT is_after) AS revenue_before, max(revenue) FILTER (is_after) AS revenue_after
    FROM (SELECT false AS is_after, * FROM {mart_cells} UNION ALL SELECT true, * FROM of_kept_rows)
    GROUP BY mart, key_value, place, name
)
SELECT mart, key_value, difference,
       string_agg(name, ',' ORDER BY place) FILTER (difference = 'changed') AS changed_columns,
       revenue_before, revenue_after
FROM compared
WHERE differs
GROUP BY ALL

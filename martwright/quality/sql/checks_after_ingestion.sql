WITH measured(suite, dataset, metric, column_name, check_name, value) AS (
    SELECT 'reconciliation', table_name, 'row_count', '*', table_name || ' has rows', landing_rows::DOUBLE
    FROM {reconcile_counts}
    UNION ALL
    SELECT 'raw', 'raw_order_items', 'row_count', '*', 'raw_order_items has rows', count(*) FROM raw_order_items
    UNION ALL
    SELECT 'raw', 'raw_order_items', 'missing_count', 'order_id', 'raw_order_items.order_id is never null', count(*)
    FROM raw_order_items WHERE order_id IS NULL
    UNION ALL
    SELECT 'raw', 'raw_order_items', 'duplicate_count', 'order_id,product_id',
           'raw_order_items.order_id+product_id is unique', count(*)
    FROM (SELECT order_id, product_id FROM raw_order_items GROUP BY ALL HAVING count(*) > 1)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT *, if((value > 0) = (metric = 'row_count'), 'pass', 'fail') AS outcome FROM measured

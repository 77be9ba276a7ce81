WITH stored AS (
    SELECT 'customer_extracts' AS table_name, customer_id, NULL AS total_amount FROM (SELECT DISTINCT * FROM customer_extracts)
    UNION ALL SELECT 'orders', customer_id, total_amount FROM (SELECT DISTINCT * FROM raw_orders)
    UNION ALL SELECT 'order_updates', customer_id, total_amount FROM (SELECT DISTINCT * FROM order_updates)
), deleted AS (
    SELECT customer_id AS deleted_id FROM customer_extracts EXCEPT SELECT customer_id FROM raw_customers
), marked AS (
    SELECT *, deleted_id IS NOT NULL AS erased, NOT (erased AND table_name = 'customer_extracts') AS stays
    FROM stored LEFT JOIN deleted ON customer_id = deleted_id
)
SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       count(DISTINCT customer_id) FILTER (erased) AS accounts_erased, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT customer_id) FILTER (NOT erased) AS accounts_after,
       count(*) FILTER (stays AND (erased OR customer_id IS NULL)) AS anonymous_rows, sum(total_amount) AS amount_after
FROM (VALUES ('customer_extracts'), ('orders'), ('order_updates')) AS tables(table_name) LEFT JOIN marked USING (table_name)
GROUP BY table_name

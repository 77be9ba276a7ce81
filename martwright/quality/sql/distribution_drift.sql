WITH cells AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           unnest(['quantity', 'unit_price', 'status', 'country', 'category', 'product_id']) AS column_name,
           unnest([quantity::VARCHAR, unit_price::VARCHAR, status, country, category, product_id::VARCHAR]) AS cell
    FROM {int_orders_enriched} WHERE order_date IS NOT NULL
), two_months AS (
    SELECT *, true AS is_now FROM cells
    UNION ALL SELECT (order_month + INTERVAL 1 MONTH)::DATE, column_name, cell, false FROM cells
), counts AS (
    SELECT order_month, column_name, column_name IN ('quantity', 'unit_price') AS is_number,
           if(is_number, try_cast(cell AS DECIMAL(22, 2)), NULL) AS number, bool_or(is_now) AS has_now,
           bool_or(NOT is_now) AS has_earlier, count(cell) FILTER (is_now) AS n, count(cell) FILTER (NOT is_now) AS earlier
    FROM two_months GROUP BY order_month, column_name, cell
), gaps AS (
    SELECT *, abs(if(is_number, sum(n) OVER up_to, n) / nullif(sum(n) OVER whole, 0)
                  - if(is_number, sum(earlier) OVER up_to, earlier) / nullif(sum(earlier) OVER whole, 0)) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY order_month, column_name), up_to AS (PARTITION BY order_month, column_name ORDER BY number)
)
SELECT order_month, column_name, sum(n)::BIGINT AS value_count, sum(earlier)::BIGINT AS previous_count,
       if(is_number, max(gap), sum(gap) / 2) AS distance
FROM gaps GROUP BY order_month, column_name, is_number HAVING bool_or(has_now) AND bool_or(has_earlier)

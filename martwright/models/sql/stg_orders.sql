SELECT order_id, customer_id,
       CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}') AND order_date NOT LIKE '0000%'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_date,
       trim(status) AS status, total_amount
FROM (SELECT DISTINCT * FROM raw_orders)
WHERE order_id IS NOT NULL

WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category, product_id, product_name,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(line_total), 0) AS revenue
    FROM {sales} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT order_month, category,
       row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id)::INTEGER AS position,
       product_id, product_name, units_sold, revenue
FROM sold
QUALIFY position <= 10

WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS everything
    FROM (SELECT product_id, sum(line_total) AS revenue FROM {sales} GROUP BY product_id HAVING revenue > 0)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

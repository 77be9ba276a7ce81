-- The days that category_demand_forecast covers, and what was really sold on them.
WITH sales AS {sales},
days AS (SELECT DISTINCT category, unnest(range(28)) AS ahead FROM sales WHERE order_date < '2025-10-01')
SELECT category, DATE '2025-10-01' + ahead::INTEGER AS forecast_date,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM sales
        WHERE category IS NOT DISTINCT FROM days.category AND order_date - DATE '2025-10-01' = ahead) AS actual_units
FROM days

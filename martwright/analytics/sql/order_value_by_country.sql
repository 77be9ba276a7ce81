SELECT country, count(*) AS total_orders, sum(value)::DOUBLE / count(*) AS mean_value,
       list_sort(list(value))[(count(*) + 1) // 2] AS median_value,
       list_sort(list(value))[(9 * count(*) + 9) // 10] AS p90_value
FROM (SELECT order_id, customer_id, country, coalesce(sum(line_total), 0) AS value FROM {sales} GROUP BY ALL)
GROUP BY country

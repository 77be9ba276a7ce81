SELECT category, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS units_sold,
       sum(line_total) AS total_revenue
FROM {sales}
GROUP BY ALL

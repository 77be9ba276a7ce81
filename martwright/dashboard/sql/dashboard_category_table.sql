SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST) AS position,
       category, units_sold, total_revenue
FROM {mart_revenue_by_category}

SELECT * FROM {mart_revenue_by_category}

SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id) AS position, * EXCLUDE (avg_order_value)
FROM {mart_revenue_by_customer}

WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {stg_orders} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND status <> 'cancelled'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

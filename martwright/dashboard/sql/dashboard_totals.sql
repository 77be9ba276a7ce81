WITH totals AS (
    SELECT coalesce(sum(total_revenue), 0) AS total_revenue,
           (SELECT coalesce(sum(nb_orders), 0)::BIGINT FROM {mart_orders_summary}) AS total_orders,
           count(*) AS active_customers
    FROM {mart_revenue_by_customer}
)
SELECT *, if(total_revenue < 0, '-', '') || format('{:,}', trunc(abs(total_revenue))::BIGINT)
          || right(total_revenue::VARCHAR, 3) || ' €' AS revenue_label
FROM totals

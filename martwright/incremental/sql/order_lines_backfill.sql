SELECT coalesce(left(order_date::VARCHAR, 7), 'unknown') AS order_month,
       count(*) FILTER (NOT updated) AS lines_before, count(*) FILTER (updated) AS lines_after,
       coalesce(sum(line_total) FILTER (NOT updated), 0) AS revenue_before,
       coalesce(sum(line_total) FILTER (updated), 0) AS revenue_after
FROM (SELECT false AS updated, * FROM {int_orders_enriched} UNION ALL SELECT true, * FROM {lines_after_updates})
GROUP BY ALL

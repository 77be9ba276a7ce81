WITH screened_orders AS {orders_with_reason}, screened_items AS {order_items_with_reason},
     screened_customers AS {customers_with_reason}, screened_products AS {products_with_reason},
checks_on_kept_rows AS (
    WITH raw_orders AS (SELECT * EXCLUDE (reason) FROM screened_orders WHERE reason IS NULL),
         raw_order_items AS (SELECT * EXCLUDE (reason) FROM screened_items WHERE reason IS NULL),
         raw_customers AS (SELECT * EXCLUDE (reason) FROM screened_customers WHERE reason IS NULL),
         raw_products AS (SELECT * EXCLUDE (reason) FROM screened_products WHERE reason IS NULL)
    SELECT * FROM {checks_marts}
), marts AS (
    SELECT version, dataset AS mart, (max(value) FILTER (metric = 'row_count'))::BIGINT AS row_count,
           (count(*) FILTER (outcome <> 'pass'))::INTEGER AS checks_failed
    FROM (SELECT 1 AS version, * FROM checks_on_kept_rows UNION ALL SELECT 2, * FROM {checks_marts})
    GROUP BY ALL
), versions AS (
    SELECT *, sum(checks_failed) OVER (PARTITION BY version) = 0 AS published FROM marts
)
SELECT *, version IS NOT DISTINCT FROM max(version) FILTER (published) OVER () AS served FROM versions

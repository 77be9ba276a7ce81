WITH staged_orders AS {stg_orders},
with_customer AS (SELECT * FROM staged_orders SEMI JOIN raw_customers USING (customer_id)),
items AS (
    SELECT *, (SELECT count(*) FROM with_customer o WHERE o.order_id = i.order_id AND status <> 'cancelled') AS times
    FROM {stg_order_items} i
), fates AS (
    SELECT coalesce(line_total, 0) AS amount, times,
           CASE WHEN NOT EXISTS (FROM staged_orders o WHERE o.order_id = i.order_id) THEN 'no_order'
                WHEN NOT EXISTS (FROM raw_products p WHERE p.product_id = i.product_id) THEN 'no_product'
                WHEN NOT EXISTS (FROM with_customer o WHERE o.order_id = i.order_id) THEN 'no_customer'
                WHEN times = 0 THEN 'not_counted' WHEN times = 1 THEN 'counted_once'
                ELSE 'counted_repeatedly' END AS fate
    FROM items i
)
SELECT fate, count(*) AS item_rows, sum(amount) AS item_revenue,
       sum(if(fate LIKE 'counted%', amount * times, 0)) AS mart_revenue
FROM fates
GROUP BY fate

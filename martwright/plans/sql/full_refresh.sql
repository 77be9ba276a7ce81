WITH screened_orders AS {orders_with_reason}, screened_items AS {order_items_with_reason},
     screened_customers AS {customers_with_reason}, screened_products AS {products_with_reason}
SELECT * FROM (
    WITH raw_orders AS (SELECT * EXCLUDE (reason) FROM screened_orders WHERE reason IS NULL),
         raw_order_items AS (SELECT * EXCLUDE (reason) FROM screened_items WHERE reason IS NULL),
         raw_customers AS (SELECT * EXCLUDE (reason) FROM screened_customers WHERE reason IS NULL),
         raw_products AS (SELECT * EXCLUDE (reason) FROM screened_products WHERE reason IS NULL)
    SELECT * FROM {refresh_stages}
)

SELECT 'stg_orders' AS dataset, order_id::VARCHAR AS key_value, count(*) AS row_count,
       concat_ws(',', if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
                      if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
                      if(count(DISTINCT [status]) > 1, 'status', NULL),
                      if(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL)) AS differing_columns
FROM {stg_orders} GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_items', item_id::VARCHAR, count(*),
       concat_ws(',', if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
                      if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
                      if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
                      if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
                      if(count(DISTINCT [line_total]) > 1, 'line_total', NULL))
FROM {stg_order_items} GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers', email, count(*),
       concat_ws(',', if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
                      if(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
                      if(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
                      if(count(DISTINCT [country]) > 1, 'country', NULL))
FROM {stg_customers} WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1

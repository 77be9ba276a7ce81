SELECT order_id, order_date, status, customer_id, first_name || ' ' || last_name AS customer_name, country,
       item_id, product_id, product_name, category, quantity, item.unit_price, line_total
FROM {stg_order_items} item
JOIN {stg_products} USING (product_id)
JOIN {stg_orders} USING (order_id)
JOIN {stg_customers} USING (customer_id)

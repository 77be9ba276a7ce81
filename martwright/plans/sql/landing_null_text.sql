SELECT order_id, customer_id, coalesce(order_date, 'nan') AS order_date, coalesce(status, 'nan') AS status,
       total_amount, (landed.order_date IS NULL)::INTEGER + (landed.status IS NULL)::INTEGER AS cells_replaced
FROM (SELECT DISTINCT * FROM raw_orders) landed

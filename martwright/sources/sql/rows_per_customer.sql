-- The rows of which sample_linked_subset returns a tenth.
WITH placed AS (SELECT DISTINCT * FROM raw_orders), items AS (SELECT DISTINCT * FROM raw_order_items)
SELECT customer_id,
       (SELECT count(*) FROM placed WHERE customer_id = own.customer_id) AS order_rows,
       (SELECT count(*) FROM items JOIN (SELECT DISTINCT order_id, customer_id FROM placed) USING (order_id)
        WHERE customer_id = own.customer_id) AS item_rows
FROM raw_customers own

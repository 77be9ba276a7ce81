WITH product_states AS (
    SELECT product_id, trim(name) AS product_name, trim(category) AS category, extracted_on,
           dense_rank() OVER (ORDER BY extracted_on)
           - row_number() OVER (PARTITION BY product_id, trim(name), trim(category) ORDER BY extracted_on) AS run
    FROM product_extracts
), product_versions AS (
    SELECT product_id, category, min(extracted_on) AS valid_from,
           row_number() OVER (PARTITION BY product_id ORDER BY min(extracted_on))::INTEGER AS version
    FROM product_states GROUP BY product_id, product_name, category, run
), product AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS next_from FROM product_versions
), customer AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS next_from FROM {customer_history}
)
SELECT order_id, item_id, order_date, status, line.customer_id, coalesce(customer.version, 0) AS customer_version,
       if(customer.version IS NULL, line.country, customer.country) AS country,
       line.product_id, coalesce(product.version, 0) AS product_version,
       if(product.version IS NULL, line.category, product.category) AS category, quantity, line_total
FROM {int_orders_enriched} line
LEFT JOIN customer ON customer.customer_id = line.customer_id
    AND order_date >= if(customer.version = 1, '-infinity', customer.valid_from) AND order_date < coalesce(customer.next_from, 'infinity')
LEFT JOIN product ON product.product_id = line.product_id
    AND order_date >= if(product.version = 1, '-infinity', product.valid_from) AND order_date < coalesce(product.next_from, 'infinity')

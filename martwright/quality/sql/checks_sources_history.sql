WITH customers AS (
    SELECT *, count(*) OVER (PARTITION BY extracted_on, customer_id) AS same_id,
           count(*) OVER (PARTITION BY extracted_on, email) AS same_email
    FROM customer_extracts
), products AS (
    SELECT *, count(*) OVER (PARTITION BY extracted_on, product_id) AS same_id FROM product_extracts
), measured(dataset, extracted_on, measures) AS (
    SELECT 'customers', extracted_on, MAP {
        'row_count *': count(*)::DOUBLE,
        'missing_count customer_id': count(*) - count(customer_id),
        'missing_count email': count(*) - count(email),
        'missing_count first_name': count(*) - count(first_name),
        'missing_count country': count(*) - count(country),
        'duplicate_count customer_id': count(DISTINCT customer_id) FILTER (same_id > 1),
        'duplicate_count email': count(DISTINCT email) FILTER (same_email > 1)}
    FROM customers GROUP BY extracted_on
    UNION ALL
    SELECT 'products', extracted_on, MAP {
        'row_count *': count(*)::DOUBLE,
        'missing_count product_id': count(*) - count(product_id),
        'missing_count name': count(*) - count(name),
        'duplicate_count product_id': count(DISTINCT product_id) FILTER (same_id > 1),
        'min unit_price': min(unit_price),
        'min stock': min(stock)}
    FROM products GROUP BY extracted_on
), listed AS (
    SELECT dataset, extracted_on, unnest(map_keys(measures)) AS label, unnest(map_values(measures)) AS value
    FROM measured
), screened AS (
    SELECT dataset, extracted_on, split_part(label, ' ', 1) AS metric, split_part(label, ' ', 2) AS column_name, value,
           CASE WHEN value IS NULL THEN 'error'
                WHEN column_name = 'stock' THEN if(value >= 0, 'pass', 'fail')
                WHEN metric IN ('row_count', 'min') THEN if(value > 0, 'pass', 'fail')
                ELSE if(value = 0, 'pass', 'fail') END AS outcome
    FROM listed
)
SELECT *, lag(outcome) OVER (PARTITION BY dataset, metric, column_name ORDER BY extracted_on) AS previous_outcome
FROM screened

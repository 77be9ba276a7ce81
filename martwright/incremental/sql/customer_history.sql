WITH dates AS (
    SELECT extracted_on, row_number() OVER by_date AS extract_no, lead(extracted_on) OVER by_date AS next_extract
    FROM (SELECT DISTINCT extracted_on FROM customer_extracts) WINDOW by_date AS (ORDER BY extracted_on)
), states AS (
    SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name, lower(trim(email)) AS email,
           trim(country) AS country, dates.*
    FROM customer_extracts JOIN dates USING (extracted_on)
), runs AS (
    SELECT *, extract_no - row_number() OVER (
        PARTITION BY customer_id, first_name, last_name, email, country ORDER BY extracted_on) AS run
    FROM states
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY min(extracted_on))::INTEGER AS version,
       first_name, last_name, email, country, min(extracted_on) AS valid_from,
       last(next_extract ORDER BY extracted_on) AS valid_to
FROM runs
GROUP BY customer_id, first_name, last_name, email, country, run

WITH RECURSIVE held AS (
    SELECT customer_id, lower(trim(email)) AS email FROM raw_customers
    UNION SELECT customer_id, lower(trim(email)) FROM customer_extracts
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM held a JOIN held b USING (email) WHERE email <> ''
), reached(customer_id, member) AS (
    SELECT DISTINCT customer_id, customer_id FROM held
    UNION SELECT customer_id, other FROM reached JOIN links ON member = one
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size,
       customer_id IN (SELECT customer_id FROM raw_customers) AS is_current
FROM reached
GROUP BY customer_id

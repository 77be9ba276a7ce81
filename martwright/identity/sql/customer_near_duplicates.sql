-- Two emails are alike if they fit one pattern in which a wildcard stands for one character or for none.
WITH emails AS (
    SELECT customer_id, email, unnest(range(length(email) + 1)) AS cut FROM {stg_customers} WHERE email <> ''
), patterns AS (
    SELECT customer_id, email, left(email, cut) AS head, unnest([email[cut + 1:], email[cut + 2:]]) AS tail
    FROM emails
)
SELECT DISTINCT a.customer_id, b.customer_id AS other_customer_id, (a.email <> b.email)::INTEGER AS distance
FROM patterns a JOIN patterns b USING (head, tail)
WHERE a.customer_id < b.customer_id

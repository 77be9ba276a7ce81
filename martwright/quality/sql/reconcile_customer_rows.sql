WITH compared AS (
    SELECT coalesce(c.customer_id, e.customer_id) AS customer_id,
           CASE WHEN e.customer_id IS NULL THEN 'added' WHEN c.customer_id IS NULL THEN 'removed'
                ELSE 'changed' END AS difference,
           concat_ws(',', if(c.first_name IS DISTINCT FROM e.first_name, 'first_name', NULL),
                          if(c.last_name IS DISTINCT FROM e.last_name, 'last_name', NULL),
                          if(c.email IS DISTINCT FROM e.email, 'email', NULL),
                          if(c.country IS DISTINCT FROM e.country, 'country', NULL),
                          if(c.created_at IS DISTINCT FROM e.created_at, 'created_at', NULL)) AS changed
    FROM raw_customers c
    FULL JOIN (SELECT * FROM customer_extracts QUALIFY extracted_on = max(extracted_on) OVER ()) e
           ON c.customer_id = e.customer_id
)
SELECT customer_id, difference, if(difference = 'changed', changed, NULL) AS changed_columns
FROM compared
WHERE difference <> 'changed' OR changed <> ''

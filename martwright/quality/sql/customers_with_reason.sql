SELECT *, CASE WHEN first_name || last_name || email || country IS NULL THEN 'missing_value'
               WHEN count(*) OVER (PARTITION BY lower(trim(email))) > 1 THEN 'duplicate_email' END AS reason
FROM raw_customers

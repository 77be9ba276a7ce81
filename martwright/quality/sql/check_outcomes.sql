-- Shared by the suites. It adds the null and uniqueness checks of `checked_columns`, whose values are in
-- `cells`, to the other checks in `measured`, and gives each check its outcome.
WITH frequencies AS (
    SELECT dataset, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
), per_column AS (
    SELECT dataset, column_name, is_key, dataset || '.' || column_name AS label,
           coalesce(sum(n) FILTER (cell IS NULL), 0) AS missing, count(cell) FILTER (n > 1) AS repeated
    FROM checked_columns LEFT JOIN frequencies USING (dataset, column_name)
    GROUP BY ALL
), results AS (
    SELECT * FROM measured
    UNION ALL
    SELECT dataset, 'missing_count', column_name, label || ' is never null', missing FROM per_column
    UNION ALL
    SELECT dataset, 'duplicate_count', column_name, label || ' is unique', repeated FROM per_column WHERE is_key
)
SELECT *, CASE WHEN value IS NULL THEN 'error'
               WHEN column_name = 'stock' THEN if(value >= 0, 'pass', 'fail')
               WHEN metric IN ('row_count', 'min') THEN if(value > 0, 'pass', 'fail')
               ELSE if(value = 0, 'pass', 'fail') END AS outcome
FROM results

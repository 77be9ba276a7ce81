WITH headers AS {file_headers},
counted AS (
    SELECT file_name, name, count(*) AS times
    FROM (SELECT file_name, unnest(names) AS name FROM headers) GROUP BY ALL
)
SELECT file_name,
       coalesce(array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(names, n)]), ','), '')
           AS missing_names,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (NOT list_contains(expected, name)), '')
           AS unexpected_names,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (times > 1), '') AS repeated_names,
       usable, data_lines
FROM headers LEFT JOIN counted USING (file_name)
GROUP BY file_name, names, expected, usable, data_lines

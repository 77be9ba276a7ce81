WITH headers AS (SELECT * FROM {file_headers} WHERE usable),
all_cells AS (
    SELECT file_name, unnest(names) AS column_name, unnest(cells) AS cell
    FROM {split_lines} JOIN headers USING (file_name)
    WHERE line_no > 1 AND len(cells) = len(names)
), marked AS (
    SELECT *, cell IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') AS missing
    FROM (SELECT file_name, entity, unnest(names) AS column_name FROM headers)
    LEFT JOIN all_cells USING (file_name, column_name)
), inferred AS (
    SELECT file_name, entity, column_name, count(*) FILTER (missing) AS missing_cells,
           CASE WHEN count(cell) = 0 OR bool_or(NOT missing AND NOT regexp_full_match(cell, ' *-?\d+(\.\d+)? *'))
                THEN 'text'
                WHEN bool_or(missing OR contains(cell, '.')) THEN 'float' ELSE 'integer' END AS inferred_type
    FROM marked GROUP BY ALL
), usual AS (
    SELECT entity, column_name, first(inferred_type ORDER BY files DESC, inferred_type) AS usual_type
    FROM (SELECT entity, column_name, inferred_type, count(*) AS files FROM inferred GROUP BY ALL)
    GROUP BY ALL
)
SELECT file_name, column_name, missing_cells, inferred_type, usual_type, inferred_type <> usual_type AS drifted
FROM inferred JOIN usual USING (entity, column_name)

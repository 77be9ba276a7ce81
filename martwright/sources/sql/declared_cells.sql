-- Each data line's cells in the declared column order, missing ones as null, and any problem with its layout.
SELECT file_name, line.entity, line_no,
       CASE WHEN NOT usable THEN 'header' WHEN len(cells) IS DISTINCT FROM len(names) THEN 'shape' END AS layout,
       [if(c IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, c)
        FOR c IN [cells[list_position(names, name)] FOR name IN expected]] AS cell
FROM {split_lines} line JOIN {file_headers} USING (file_name)
WHERE line_no > 1 AND line_text <> ''

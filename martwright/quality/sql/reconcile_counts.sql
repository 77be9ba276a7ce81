SELECT table_name, rows_read AS source_rows, rows_loaded AS landing_rows,
       rows_read - rows_loaded AS rows_deduplicated, if(rows_read = rows_loaded, 'OK', 'MISMATCH') AS status,
       table_name IN ('customers', 'products') AS gating
FROM {ingest_sources}

WITH unstopped(stage_no, stage, checks_run, checks_failed, rows_written, revenue) AS (
    SELECT 1, 'checks_sources', count(*), count(*) FILTER (outcome <> 'pass'), NULL, NULL FROM {checks_sources}
    UNION ALL
    SELECT 2, 'ingest_sources', 0, 0, sum(rows_loaded), NULL FROM {ingest_sources}
    UNION ALL
    SELECT 3, 'checks_landing', count(*), count(*) FILTER (outcome <> 'pass'), NULL, NULL FROM {checks_landing}
    UNION ALL
    SELECT 4, 'reconcile_counts', count(*), count(*) FILTER (status <> 'OK'), NULL, NULL
    FROM {reconcile_counts} WHERE gating
    UNION ALL
    SELECT 5, 'build_models', 0, 0, sum(row_count), sum(amount) FILTER (mart = 'mart_revenue_by_customer')
    FROM {mart_totals}
    UNION ALL
    SELECT 6, 'model_tests', count(*), count(*) FILTER (outcome <> 'pass'), NULL, NULL FROM {model_tests}
    UNION ALL
    SELECT 7, 'checks_marts', count(*), count(*) FILTER (outcome <> 'pass'), NULL, NULL FROM {checks_marts}
), gated AS (
    SELECT *, stage_no <= coalesce(min(stage_no) FILTER (checks_failed > 0) OVER (), 7) AS ran FROM unstopped
)
SELECT stage_no, stage, CASE WHEN NOT ran THEN 'skipped' WHEN checks_failed > 0 THEN 'fail' ELSE 'pass' END AS outcome,
       if(ran, checks_run, NULL)::INTEGER AS checks_run, if(ran, checks_failed, NULL)::INTEGER AS checks_failed,
       if(ran, rows_written, NULL)::BIGINT AS rows_written, if(ran, revenue, NULL)::DECIMAL(38, 2) AS revenue
FROM gated

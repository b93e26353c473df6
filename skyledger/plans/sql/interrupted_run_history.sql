-- For a snapshot in which some document is pending.
WITH pending AS (
    SELECT * FROM ${bronze_rows}
    UNION ALL
    SELECT * FROM ${stage_rows} WHERE source_file NOT IN (SELECT source_file FROM weather_bronze)
), loaded AS (
    SELECT count(*) FROM ${stage_documents} WHERE file_path NOT IN (SELECT source_file FROM weather_bronze)
), merged AS (
    SELECT count(*) FROM pending ANTI JOIN weather_silver USING (date, hour)
)
SELECT * FROM (VALUES
    ('after_stop', TIMESTAMP '2026-01-01 01:00:00', 'load_stage_to_bronze', 'SUCCEEDED', (FROM loaded)),
    ('after_stop', TIMESTAMP '2026-01-01 01:00:00', 'load_bronze_to_silver', 'EXECUTING', NULL),
    ('after_restart', TIMESTAMP '2026-01-01 01:00:00', 'load_stage_to_bronze', 'SUCCEEDED', (FROM loaded)),
    ('after_restart', TIMESTAMP '2026-01-01 01:00:00', 'load_bronze_to_silver', 'FAILED', NULL),
    ('after_restart', TIMESTAMP '2026-01-02 01:00:00', 'load_stage_to_bronze', 'SUCCEEDED', 0),
    ('after_restart', TIMESTAMP '2026-01-02 01:00:00', 'load_bronze_to_silver', 'SUCCEEDED', (FROM merged))
) history(moment, run_time, task_name, run_state, rows_out)

WITH pending AS (
    SELECT * FROM ${bronze_rows}
    UNION ALL
    SELECT * FROM ${stage_rows} WHERE source_file NOT IN (SELECT source_file FROM weather_bronze)
), written AS (
    SELECT 1 AS step, 'bronze' AS layer, CAST(load_ts AS DATE) AS day, load_ts AS written_at FROM weather_bronze
    UNION ALL
    SELECT 1, 'silver', date, updated_at FROM weather_silver
    UNION ALL
    SELECT 2, 'bronze', DATE '2026-01-01', TIMESTAMP '2026-01-01 01:00:00' FROM ${stage_documents}
    WHERE file_path NOT IN (SELECT source_file FROM weather_bronze)
    UNION ALL
    SELECT 3, 'silver', date, TIMESTAMP '2026-01-01 01:00:00' FROM pending ANTI JOIN weather_silver USING (date, hour)
)
SELECT phase, layer, day, count(*) AS row_count, max(written_at) AS last_written
FROM written JOIN (VALUES (1, 'imported'), (2, 'loaded'), (3, 'merged')) phases(last_step, phase) ON step <= last_step
GROUP BY phase, layer, day

WITH nights AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-12-21 01:00:00', TIMESTAMP '2025-12-28 01:00:00', INTERVAL 1 DAY))
           AS run_time
), files AS (
    SELECT file_path, min(run_time) AS night FROM stage_files JOIN nights ON modified_at <= run_time GROUP BY file_path
), loaded AS (
    SELECT night FROM files JOIN ${stage_documents} USING (file_path)
), merged AS (
    SELECT night,
           date IS NULL OR hour IS NULL
               OR (known IS NULL AND night = min(night) OVER (PARTITION BY date, hour)) AS inserted
    FROM files
    JOIN ${stage_rows} ON source_file = file_path
    LEFT JOIN (SELECT DISTINCT date, hour, true AS known FROM weather_silver) USING (date, hour)
), counts AS (
    SELECT run_time,
           (SELECT count(*) FROM files WHERE night = run_time) AS file_count,
           (SELECT count(*) FROM loaded WHERE night = run_time) AS document_count,
           (SELECT count(*) FROM merged WHERE night = run_time) AS hour_count,
           (SELECT count(*) FROM merged WHERE night = run_time AND inserted) AS insert_count
    FROM nights
)
SELECT run_time, 'load_stage_to_bronze' AS task_name, 'SUCCEEDED' AS run_state, file_count AS rows_in,
       document_count AS rows_out
FROM counts
UNION ALL
SELECT run_time, 'load_bronze_to_silver', if(document_count = 0, 'SKIPPED', 'SUCCEEDED'), hour_count, insert_count
FROM counts

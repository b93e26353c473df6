SELECT database_name, task_name, CAST(date_trunc('month', scheduled_time) AS DATE) AS month, count(*) AS runs,
       count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded, count(*) FILTER (run_state = 'FAILED') AS failed,
       count(*) FILTER (run_state = 'SKIPPED') AS skipped,
       CAST(coalesce(sum(rows_out) FILTER (run_state = 'SUCCEEDED'), 0) AS BIGINT) AS rows_written,
       median(duration) AS median_seconds, max(duration) AS max_seconds
FROM (
    SELECT *, CASE WHEN run_state = 'SUCCEEDED' AND ended_at >= started_at
                   THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS duration
    FROM task_runs
)
GROUP BY ALL

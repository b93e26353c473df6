WITH numbered AS (
    SELECT *, run_state = 'FAILED' AS failed,
           count(*) FILTER (run_state = 'SUCCEEDED') OVER (
               PARTITION BY database_name, task_name ORDER BY scheduled_time DESC, run_id DESC
           ) AS successes_to_come
    FROM task_runs
    WHERE run_state IN ('SUCCEEDED', 'FAILED')
)
SELECT database_name, task_name, first(run_id ORDER BY scheduled_time, run_id) AS first_run_id,
       first(error_message ORDER BY scheduled_time, run_id) AS first_error, min(scheduled_time) AS first_failed,
       max(scheduled_time) FILTER (failed) AS last_failed, count(*) FILTER (failed) AS failed_runs,
       max(scheduled_time) FILTER (NOT failed) AS recovered_at
FROM numbered
GROUP BY database_name, task_name, successes_to_come
HAVING failed_runs > 0

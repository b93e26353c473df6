SELECT * FROM task_runs
WHERE scheduled_time BETWEEN TIMESTAMP '2025-12-25 01:00:00' AND TIMESTAMP '2026-01-01 01:00:00'
ORDER BY scheduled_time DESC

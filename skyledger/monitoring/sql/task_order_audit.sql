WITH steps AS (
    SELECT graph_run_id,
           count(*) FILTER (task_name = 'load_stage_to_bronze') AS bronze,
           count(*) FILTER (task_name = 'load_stage_to_bronze' AND run_state = 'SUCCEEDED') AS loaded,
           count(*) FILTER (task_name = 'load_bronze_to_silver') AS silver,
           min(ended_at) FILTER (task_name = 'load_stage_to_bronze' AND run_state = 'SUCCEEDED') AS bronze_ended,
           min(started_at) FILTER (task_name = 'load_bronze_to_silver') AS silver_started
    FROM task_runs
    GROUP BY graph_run_id
)
SELECT graph_run_id,
       CASE WHEN silver > 0 AND bronze = 0 THEN 'no_bronze_step'
            WHEN silver > 0 AND loaded = 0 THEN 'bronze_not_succeeded'
            WHEN silver = 0 AND loaded > 0 THEN 'no_silver_step'
            WHEN silver_started < bronze_ended THEN 'started_early' END AS problem,
       bronze_ended, silver_started
FROM steps
WHERE problem IS NOT NULL

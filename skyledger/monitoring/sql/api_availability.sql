SELECT target_date, count(*) AS attempts, count(*) FILTER (http_status IS NULL) AS timeouts,
       count(DISTINCT request_id) AS requests, count(DISTINCT request_id) FILTER (http_status < 400) AS succeeded,
       count(DISTINCT request_id) FILTER (attempt > 1) AS retried, succeeded / requests AS success_rate,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 95 + 99) // 100] AS p95_elapsed_ms
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses)
GROUP BY target_date

SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end, count(*) AS attempts,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failures,
       count(*) FILTER (http_status = 429) AS throttled, failures / attempts AS failure_rate
FROM (
    SELECT http_status, time_bucket(INTERVAL 5 MINUTES, fetched_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT response_id, fetched_at, http_status FROM api_responses)
)
GROUP BY window_start

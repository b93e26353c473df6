WITH calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2025-12-15', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS target_date
), due AS (
    SELECT config_id, target_date, location,
           prefix || '/date=' || target_date || '/weather_' || target_date || '.json' AS file_path
    FROM extract_configs JOIN calendar ON target_date BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
), replies AS (
    SELECT * FROM api_replies QUALIFY reply_id = min(reply_id) OVER (PARTITION BY config_id, target_date, attempt)
), last_replies AS (
    SELECT * FROM replies
    WHERE coalesce(elapsed_ms, 0) <= 10000 AND attempt BETWEEN 1 AND 4
      AND (attempt = 4 OR http_status NOT IN (429, 500, 502, 503, 504))
    QUALIFY attempt = min(attempt) OVER (PARTITION BY config_id, target_date)
)
SELECT config_id, target_date, location, file_path, CAST(coalesce(attempt, 4) AS BIGINT) AS attempts,
       http_status AS last_status,
       coalesce(bool_or(http_status < 400 AND json_valid(body)) OVER (PARTITION BY file_path), false) AS landed
FROM due LEFT JOIN last_replies USING (config_id, target_date)
WHERE file_path NOT IN (SELECT file_path FROM stage_files UNION SELECT source_file FROM weather_bronze)

WITH calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2025-12-15', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS target_date
), due AS (
    SELECT config_id, target_date, location,
           prefix || '/date=' || target_date || '/weather_' || target_date || '.json' AS file_path
    FROM extract_configs JOIN calendar ON target_date BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
)
SELECT config_id, target_date, location, file_path, count(DISTINCT response_id) AS failed_attempts
FROM due LEFT JOIN api_responses USING (config_id, target_date)
WHERE file_path NOT IN (SELECT file_path FROM stage_files UNION SELECT source_file FROM weather_bronze)
GROUP BY config_id, target_date, location, file_path
HAVING count(*) FILTER (http_status < 400 AND json_valid(body)) = 0

-- The response that ends up in each landing path.
SELECT prefix || '/date=' || target_date || '/weather_' || target_date || '.json' AS file_path,
       target_date, response_id, location, body
FROM api_responses JOIN extract_configs USING (config_id)
WHERE http_status < 400 AND json_valid(body)
QUALIFY row_number() OVER (PARTITION BY prefix, target_date ORDER BY fetched_at DESC, response_id DESC) = 1

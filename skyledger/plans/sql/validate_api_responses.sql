SELECT DISTINCT response_id, config_id, target_date,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status IN (429, 500, 502, 503, 504) THEN 'retryable'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document, '$.location') IS DISTINCT FROM 'OBJECT' THEN 'no_location'
            WHEN coalesce(json_array_length(document, '$.forecast.forecastday'), 0) = 0 THEN 'no_forecast'
            WHEN list_contains(json_extract_string(document, '$.forecast.forecastday[*].date'),
                               CAST(target_date AS VARCHAR)) THEN 'ok'
            ELSE 'wrong_date' END AS verdict
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)

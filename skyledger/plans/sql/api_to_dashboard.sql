WITH landed AS MATERIALIZED ${landed_responses}, documents AS (
    SELECT file_path AS source_file, NULL AS load_ts,
           unnest(if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [json(body)])) AS payload
    FROM landed
), keyed AS (
    SELECT date AS key, * FROM ${hourly_rows}
)
SELECT key AS date, row_count, avg_temp, avg_humidity, avg_uv, top_condition FROM ${overview_by_key}

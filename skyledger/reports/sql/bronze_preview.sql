SELECT nullif(CAST(document -> '$.location' AS VARCHAR), 'null') AS location_json,
       nullif(CAST(document -> '$.forecast' AS VARCHAR), 'null') AS forecast_json,
       source_file, load_ts, document ->> '$.location.name' AS city,
       CASE WHEN json_type(document, '$.forecast.forecastday') = 'ARRAY'
            THEN CAST(json_array_length(document, '$.forecast.forecastday') AS INTEGER) END AS day_count
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM weather_bronze)

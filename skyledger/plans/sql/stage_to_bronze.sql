WITH bronze AS (
    SELECT source_file, load_ts, payload FROM weather_bronze
    UNION ALL
    SELECT file_path, TIMESTAMP '2026-01-01 01:00:00', payload FROM ${stage_documents}
    WHERE file_path NOT IN (SELECT source_file FROM weather_bronze)
)
SELECT source_file, load_ts, payload, document ->> '$.location.name' AS city,
       document ->> '$.forecast.forecastday[0].date' AS first_date
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM bronze)

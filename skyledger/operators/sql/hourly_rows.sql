-- One typed row per hour element of "documents" (payload, source_file, load_ts), which the caller defines.
WITH parsed AS (
    SELECT source_file, load_ts, CASE WHEN json_valid(payload) THEN payload END AS payload FROM documents
), days AS (
    SELECT source_file, load_ts, json_extract(payload, '$.location') AS l,
           unnest(json_extract(payload, '$.forecast.forecastday[*]')) AS d
    FROM parsed
), hours AS (
    SELECT source_file, load_ts, l, d ->> '$.date' AS date_text, d -> '$.astro' AS astro, d -> '$.day' AS totals,
           unnest(json_extract(d, '$.hour[*]')) AS h
    FROM days
), texts AS (
    SELECT *, h ->> '$.time' AS time_text,
           [l ->> '$.lat', l ->> '$.lon', totals ->> '$.avgtemp_c', totals ->> '$.avghumidity', totals ->> '$.uv',
            h ->> '$.temp_c', h ->> '$.humidity', h ->> '$.wind_kph', h ->> '$.precip_mm'] AS numerals
    FROM hours
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(n AS DOUBLE) END
            FOR n IN numerals] AS numbers,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN try_cast(date_text AS DATE) END AS date,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):\d{2}(:\d{2}(\.\d+)?)?')
                THEN try_cast(time_text AS TIMESTAMP) END AS hour
    FROM texts
)
SELECT date, hour, l ->> '$.name' AS city, l ->> '$.country' AS country, numbers[1] AS lat, numbers[2] AS lon,
       astro ->> '$.sunrise' AS sunrise, astro ->> '$.sunset' AS sunset, numbers[3] AS avg_daily_temp,
       try_cast(round(numbers[4]) AS INTEGER) AS avg_daily_humidity, numbers[5] AS daily_uv,
       h ->> '$.condition.text' AS condition, numbers[6] AS hourly_temp,
       try_cast(round(numbers[7]) AS INTEGER) AS hourly_humidity, TIMESTAMP '2026-01-01 01:00:00' AS updated_at,
       source_file, load_ts, numbers[8] AS wind_kph, numbers[9] AS precip_mm,
       [value FOR value IN [
           {name: 'date', raw: date_text, lost: date IS NULL},
           {name: 'hour', raw: time_text, lost: hour IS NULL},
           {name: 'lat', raw: numerals[1], lost: numbers[1] IS NULL},
           {name: 'lon', raw: numerals[2], lost: numbers[2] IS NULL},
           {name: 'avg_daily_temp', raw: numerals[3], lost: numbers[3] IS NULL},
           {name: 'avg_daily_humidity', raw: numerals[4], lost: numbers[4] IS NULL},
           {name: 'daily_uv', raw: numerals[5], lost: numbers[5] IS NULL},
           {name: 'hourly_temp', raw: numerals[6], lost: numbers[6] IS NULL},
           {name: 'hourly_humidity', raw: numerals[7], lost: numbers[7] IS NULL}
       ] IF value.raw IS NOT NULL AND value.lost] AS unreadable,
       len(unreadable) > 0 AS is_bad
FROM typed

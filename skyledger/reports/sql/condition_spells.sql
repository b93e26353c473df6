WITH hourly AS (
    SELECT lat, lon, date_trunc('hour', hour) AS clock_hour, min(lower(trim(condition, ' '))) AS label
    FROM weather_silver
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour IS NOT NULL AND trim(condition, ' ') <> ''
    GROUP BY ALL
), numbered AS (
    SELECT *, clock_hour - to_hours(row_number() OVER (PARTITION BY lat, lon, label ORDER BY clock_hour)) AS spell
    FROM hourly
)
SELECT lat, lon, min(clock_hour) AS start_hour, max(clock_hour) AS end_hour, label, count(*) AS hours
FROM numbered
GROUP BY lat, lon, label, spell

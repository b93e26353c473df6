WITH observed AS (
    SELECT lat, lon, date_trunc('hour', hour) AS clock_hour, avg(hourly_temp) AS mean
    FROM weather_silver
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour IS NOT NULL AND hourly_temp IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lead(mean) OVER timeline AS next_mean,
           date_diff('hour', clock_hour, lead(clock_hour) OVER timeline) AS step
    FROM observed
    WINDOW timeline AS (PARTITION BY lat, lon ORDER BY clock_hour)
)
SELECT lat, lon, clock_hour AS hour, mean AS temp, false AS filled FROM observed
UNION ALL
SELECT lat, lon, clock_hour + to_hours(k), mean + (next_mean - mean) * k / step, true
FROM (SELECT *, unnest(range(1, step)) AS k FROM steps WHERE step <= 7)

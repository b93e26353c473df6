WITH covered AS (
    SELECT DISTINCT lat, lon, date_trunc('hour', hour) AS clock_hour
    FROM weather_silver
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour IS NOT NULL
)
SELECT lat, lon, earlier + INTERVAL 1 HOUR AS gap_start, clock_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', earlier, clock_hour) - 1 AS missing_hours
FROM (SELECT *, lag(clock_hour) OVER (PARTITION BY lat, lon ORDER BY clock_hour) AS earlier FROM covered)
WHERE missing_hours > 0

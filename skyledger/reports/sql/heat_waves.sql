WITH hot AS (
    SELECT lat, lon, date, max(hourly_temp) AS high
    FROM weather_silver
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
    HAVING high >= 35
)
SELECT lat, lon, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(high) AS peak_temp
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY date) AS INTEGER) AS wave FROM hot)
GROUP BY lat, lon, wave
HAVING count(*) >= 3

SELECT *, count(*) OVER (PARTITION BY lat, lon, date, hour) AS copies
FROM weather_silver
WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY lat, lon, date, hour
    ORDER BY updated_at, city, country, sunrise, sunset, avg_daily_temp, avg_daily_humidity, daily_uv, condition,
             hourly_temp, hourly_humidity
)
UNION ALL
SELECT *, 1 FROM weather_silver WHERE lat IS NULL OR lon IS NULL OR date IS NULL OR hour IS NULL

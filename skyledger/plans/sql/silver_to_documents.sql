-- All columns but the body, which is checked by flattening it again.
SELECT date, city, country, lat, lon, sunrise, sunset, avg_daily_temp, avg_daily_humidity, daily_uv,
       count(*) AS hour_count, min(hour) AS first_hour, max(hour) AS last_hour
FROM weather_silver
WHERE date IS NOT NULL
GROUP BY ALL

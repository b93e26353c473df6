-- The greatest reported mean of each location and date.
SELECT lat, lon, date, max(avg_daily_temp) AS day_temp
FROM weather_silver
WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL AND avg_daily_temp IS NOT NULL
GROUP BY lat, lon, date

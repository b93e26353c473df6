SELECT lat, lon, date, min(hourly_temp) AS min_temp, first(hour ORDER BY hourly_temp, hour) AS min_hour,
       max(hourly_temp) AS max_temp, first(hour ORDER BY hourly_temp DESC, hour) AS max_hour,
       max(hourly_temp) - min(hourly_temp) AS temp_range
FROM weather_silver
WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AND hourly_temp IS NOT NULL
GROUP BY lat, lon, date

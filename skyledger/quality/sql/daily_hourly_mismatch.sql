SELECT lat, lon, date, count(*) AS row_count, avg(avg_daily_temp) AS reported_temp, avg(hourly_temp) AS measured_temp
FROM weather_silver
WHERE lat + lon + avg_daily_temp + hourly_temp IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
GROUP BY lat, lon, date
HAVING count(DISTINCT hour(hour)) = 24 AND abs(reported_temp - measured_temp) > 1 + 1e-9

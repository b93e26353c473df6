SELECT country, city, CAST(hour(hour) AS INTEGER) AS hour_of_day, count(*) AS row_count, avg(hourly_temp) AS avg_temp,
       min(hourly_temp) AS min_temp, max(hourly_temp) AS max_temp, avg(hourly_humidity) AS avg_humidity
FROM weather_silver
WHERE hour IS NOT NULL
GROUP BY ALL

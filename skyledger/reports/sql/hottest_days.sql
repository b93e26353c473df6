SELECT country, city,
       CAST(row_number() OVER (PARTITION BY country, city ORDER BY max(hourly_temp) DESC, date) AS INTEGER) AS day_rank,
       date, max(hourly_temp) AS max_temp
FROM weather_silver
WHERE city IS NOT NULL AND date IS NOT NULL AND hourly_temp IS NOT NULL
GROUP BY country, city, date
QUALIFY day_rank <= 5

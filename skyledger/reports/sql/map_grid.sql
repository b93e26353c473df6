SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon, month,
       CAST(sum(readings) AS BIGINT) AS row_count, count(*) AS locations, avg(mean) AS avg_temp
FROM (
    SELECT lat, lon, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS readings, avg(hourly_temp) AS mean
    FROM weather_silver
    WHERE date IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY ALL
)
GROUP BY ALL

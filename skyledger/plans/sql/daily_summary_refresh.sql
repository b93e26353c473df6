SELECT country, city, date, count(*) AS row_count, count(*) FILTER (is_new) AS new_rows,
       min(hourly_temp) AS min_temp, avg(hourly_temp) AS avg_temp, max(hourly_temp) AS max_temp
FROM (
    SELECT country, city, date, hourly_temp, false AS is_new FROM weather_silver
    UNION ALL
    SELECT country, city, date, hourly_temp, true
    FROM ${bronze_rows} ANTI JOIN weather_silver USING (lat, lon, date, hour)
)
WHERE date IS NOT NULL
GROUP BY country, city, date

WITH used AS (SELECT * FROM weather_silver WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour IS NOT NULL)
SELECT *
FROM (
    SELECT lat, lon, hour AS last_hour, city, country, sunrise, sunset, condition, hourly_temp, hourly_humidity
    FROM used
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lat, lon
        ORDER BY hour DESC, updated_at DESC, city DESC, country DESC, sunrise DESC, sunset DESC, condition DESC,
                 hourly_temp DESC, hourly_humidity DESC
    )
) JOIN (
    SELECT lat, lon, min(hour) AS first_hour, count(DISTINCT date) AS days, min(hourly_temp) AS min_temp,
           avg(hourly_temp) AS avg_temp, max(hourly_temp) AS max_temp
    FROM used
    GROUP BY lat, lon
) USING (lat, lon)

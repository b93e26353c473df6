SELECT country, city, lat, lon, hour, hourly_temp, avg(hourly_temp) OVER peers AS usual_temp,
       (hourly_temp - avg(hourly_temp) OVER peers) / stddev_samp(hourly_temp) OVER peers AS z_score
FROM weather_silver
WHERE city IS NOT NULL AND hour IS NOT NULL AND hourly_temp IS NOT NULL
WINDOW peers AS (PARTITION BY country, city, month(hour), hour(hour))
QUALIFY count(*) OVER peers >= 20 AND min(hourly_temp) OVER peers < max(hourly_temp) OVER peers
    AND abs(z_score) > 3 + 1e-9

SELECT country, city, count(*) AS pairs,
       CASE WHEN count(DISTINCT hourly_temp) > 1 AND count(DISTINCT hourly_humidity) > 1
            THEN corr(hourly_humidity, hourly_temp) END AS correlation,
       CASE WHEN count(DISTINCT hourly_temp) > 1 THEN regr_slope(hourly_humidity, hourly_temp) END AS slope
FROM weather_silver
WHERE hourly_temp IS NOT NULL AND hourly_humidity IS NOT NULL
GROUP BY country, city

SELECT CASE grouping(country, city, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, city, month, count(*) AS row_count, count(DISTINCT date) AS days, min(hourly_temp) AS min_temp,
       avg(hourly_temp) AS avg_temp, max(hourly_temp) AS max_temp, avg(hourly_humidity) AS avg_humidity
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM weather_silver)
GROUP BY ROLLUP (country, city, month)

SELECT country, city, CAST(month(date) AS INTEGER) AS month_of_year, count(*) AS readings,
       quantile_cont(hourly_temp, 0.05) AS p05, quantile_cont(hourly_temp, 0.5) AS p50,
       quantile_cont(hourly_temp, 0.95) AS p95
FROM weather_silver
WHERE date IS NOT NULL AND hourly_temp IS NOT NULL
GROUP BY ALL

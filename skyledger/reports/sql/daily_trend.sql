WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY country, city, date, condition) AS alike,
           1 = row_number() OVER (
               PARTITION BY country, city, date, lat, lon, avg_daily_temp, avg_daily_humidity, daily_uv
           ) AS is_report
    FROM weather_silver
    WHERE date IS NOT NULL
)
SELECT country, city, date, count(*) FILTER (is_report) AS reports, avg(avg_daily_temp) FILTER (is_report) AS avg_temp,
       avg(avg_daily_humidity) FILTER (is_report) AS avg_humidity, avg(daily_uv) FILTER (is_report) AS avg_uv,
       first(condition ORDER BY alike DESC, condition) FILTER (condition IS NOT NULL) AS top_condition
FROM marked
GROUP BY country, city, date

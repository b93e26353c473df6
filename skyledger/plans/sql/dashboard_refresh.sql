WITH dated AS (SELECT * FROM weather_silver WHERE date IS NOT NULL)
SELECT min(date) AS start_date, max(date) AS end_date, count(*) AS row_count, avg(avg_daily_temp) AS avg_temp,
       avg(avg_daily_humidity) AS avg_humidity, avg(daily_uv) AS avg_uv,
       (SELECT condition FROM dated WHERE condition IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
           AS top_condition,
       (SELECT count(*) FROM (SELECT DISTINCT date, sunrise, sunset FROM dated)) AS sun_rows,
       (SELECT count(*) FROM (SELECT DISTINCT lat, lon FROM dated)) AS map_points,
       max(updated_at) AS last_updated
FROM dated

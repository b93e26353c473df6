SELECT date, count(*) AS locations, count(*) FILTER (delay > 1) AS late_locations, avg(delay) AS avg_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (
    SELECT date, CAST(min(updated_at) AS DATE) - date AS delay
    FROM weather_silver
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL
    GROUP BY lat, lon, date
)
GROUP BY date

SELECT lat, lon, max(date) AS last_date, max(updated_at) AS last_updated,
       CAST(max(max(date)) OVER () - max(date) AS INTEGER) AS days_behind
FROM weather_silver
WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL
GROUP BY lat, lon
QUALIFY days_behind > 1

-- The overview figures per value of "key" in "keyed", which the caller defines.
SELECT key, count(*) AS row_count, min(date) AS min_date, max(date) AS max_date, max(updated_at) AS last_updated,
       count(DISTINCT (lat, lon)) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS locations,
       avg(avg_daily_temp) AS avg_temp, avg(avg_daily_humidity) AS avg_humidity, avg(daily_uv) AS avg_uv,
       first(condition ORDER BY alike DESC, condition) FILTER (condition IS NOT NULL) AS top_condition
FROM (SELECT *, count(*) OVER (PARTITION BY key, condition) AS alike FROM keyed)
GROUP BY key

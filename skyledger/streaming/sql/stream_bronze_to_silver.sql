-- All columns but updated_at, which is the time of the run.
SELECT * EXCLUDE (updated_at, source_file, wind_kph, precip_mm, unreadable, is_bad)
FROM ${bronze_rows} ANTI JOIN weather_silver USING (date, hour)
QUALIFY date IS NULL OR hour IS NULL OR load_ts = min(load_ts) OVER (PARTITION BY date, hour)

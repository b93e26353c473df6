SELECT date, rule, count(*) AS violations
FROM (
    SELECT date, unnest([
        CASE WHEN date IS NULL OR hour IS NULL THEN 'null_key' END,
        CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_location' END,
        CASE WHEN CAST(hour AS DATE) <> date THEN 'hour_off_date' END,
        CASE WHEN hour <> date_trunc('hour', hour) THEN 'off_the_hour' END,
        CASE WHEN hourly_temp < -90 OR hourly_temp > 60 THEN 'temp_range' END,
        CASE WHEN hourly_humidity < 0 OR hourly_humidity > 100 THEN 'humidity_range' END,
        CASE WHEN copies > 1 AND lat + lon IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL THEN 'repeated_key' END
    ]) AS rule
    FROM (SELECT *, count(*) OVER (PARTITION BY lat, lon, date, hour) AS copies FROM weather_silver)
)
WHERE rule IS NOT NULL
GROUP BY date, rule

SELECT lat, lon, CAST(hour AS DATE) AS day, count(*) AS readings, min(hourly_temp) AS min_temp,
       avg(hourly_temp) AS avg_temp, max(hourly_temp) AS max_temp
FROM (
    SELECT * FROM ${bronze_rows}
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour IS NOT NULL AND hourly_temp IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY lat, lon, hour ORDER BY load_ts, hourly_temp)
)
GROUP BY ALL

SELECT lat, lon, hour, load_ts, hourly_temp, hourly_humidity, condition, city
FROM ${bronze_rows}
WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY lat, lon
    ORDER BY hour DESC, load_ts DESC, hourly_temp DESC, hourly_humidity DESC, condition DESC, city DESC
)

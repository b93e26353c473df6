SELECT weather_silver.*, wind_kph, precip_mm
FROM weather_silver LEFT JOIN (
    SELECT lat, lon, date, hour, wind_kph, precip_mm FROM ${bronze_rows}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lat, lon, date, hour ORDER BY load_ts DESC, wind_kph DESC, precip_mm DESC
    )
) USING (lat, lon, date, hour)

WITH chosen AS (
    SELECT * FROM ${bronze_rows}
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lat, lon, date, hour
        ORDER BY load_ts DESC, city DESC, country DESC, sunrise DESC, sunset DESC, avg_daily_temp DESC,
                 avg_daily_humidity DESC, daily_uv DESC, condition DESC, hourly_temp DESC, hourly_humidity DESC
    )
)
SELECT * FROM weather_silver ANTI JOIN chosen USING (lat, lon, date, hour)
UNION ALL
SELECT * FROM ${chosen_as_silver}

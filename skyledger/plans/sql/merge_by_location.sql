WITH chosen AS (SELECT * FROM ${bronze_rows} ANTI JOIN weather_silver USING (lat, lon, date, hour))
SELECT * FROM ${chosen_as_silver}

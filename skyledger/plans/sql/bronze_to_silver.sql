WITH chosen AS (SELECT * FROM ${bronze_rows} ANTI JOIN weather_silver USING (date, hour))
SELECT * FROM weather_silver UNION ALL SELECT * FROM ${chosen_as_silver}

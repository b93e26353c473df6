SELECT source_file,
       CASE WHEN NOT EXISTS (FROM weather_silver s WHERE s.date = b.date AND s.hour = b.hour) THEN 'inserted'
            WHEN NOT EXISTS (
                FROM weather_silver s WHERE s.date = b.date AND s.hour = b.hour AND s.lat = b.lat AND s.lon = b.lon
            ) THEN 'other_location'
            WHEN EXISTS (
                FROM weather_silver s WHERE s.date = b.date AND s.hour = b.hour AND s.lat = b.lat AND s.lon = b.lon
                    AND s.hourly_temp IS NOT DISTINCT FROM b.hourly_temp
                    AND s.hourly_humidity IS NOT DISTINCT FROM b.hourly_humidity
                    AND s.condition IS NOT DISTINCT FROM b.condition
            ) THEN 'repeat'
            ELSE 'correction' END AS outcome,
       count(*) AS row_count
FROM ${bronze_rows} b
GROUP BY source_file, outcome

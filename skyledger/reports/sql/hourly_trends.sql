SELECT hour, hourly_temp, hourly_humidity FROM weather_silver WHERE date IS NOT NULL ORDER BY hour NULLS LAST

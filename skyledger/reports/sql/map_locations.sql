SELECT DISTINCT lat, lon FROM weather_silver WHERE date IS NOT NULL

SELECT DISTINCT date, sunrise, sunset FROM weather_silver WHERE date IS NOT NULL ORDER BY date

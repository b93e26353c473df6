SELECT * EXCLUDE (city, country) FROM weather_silver
WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
ORDER BY hour NULLS LAST

WITH keyed AS (SELECT {'country': country, 'city': city} AS key, * FROM weather_silver WHERE date IS NOT NULL)
SELECT key.country AS country, key.city AS city, row_count, locations, min_date AS first_date, max_date AS last_date,
       last_updated, avg_temp, avg_humidity, avg_uv, top_condition
FROM ${overview_by_key}

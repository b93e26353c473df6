WITH keyed AS (SELECT country AS key, * FROM weather_silver WHERE date IS NOT NULL)
SELECT key AS country, * EXCLUDE (key, locations) FROM ${overview_by_key}

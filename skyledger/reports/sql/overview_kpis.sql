WITH keyed AS (
    SELECT filter_id AS key, weather_silver.*
    FROM date_filters JOIN weather_silver ON date BETWEEN start_date AND end_date
)
SELECT filter_id, coalesce(row_count, 0) AS row_count, avg_temp, avg_humidity, avg_uv, top_condition
FROM date_filters LEFT JOIN ${overview_by_key} ON key = filter_id

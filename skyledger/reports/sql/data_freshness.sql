SELECT filter_id, max(updated_at) AS last_updated
FROM date_filters LEFT JOIN weather_silver ON date BETWEEN start_date AND end_date
GROUP BY filter_id

WITH cells AS (
    SELECT * FROM (
        SELECT CAST(COLUMNS('^(lat|lon|avg_daily_.*|daily_uv|hourly_.*)$') AS DOUBLE) FROM weather_silver
    ) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT * FROM (
        SELECT CAST(date AS TIMESTAMP) AS date, hour, updated_at FROM weather_silver
    ) UNPIVOT INCLUDE NULLS (moment FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT * FROM (
        SELECT city, country, sunrise, sunset, condition FROM weather_silver
    ) UNPIVOT INCLUDE NULLS (words FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS row_count,
       row_count - count(number) - count(moment) - count(words) AS null_count,
       count(DISTINCT number) + count(DISTINCT moment) + count(DISTINCT words) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, min(moment) AS min_time, max(moment) AS max_time,
       CAST(max(length(words)) AS INTEGER) AS max_length
FROM (SELECT column_name FROM (DESCRIBE weather_silver)) LEFT JOIN cells USING (column_name)
GROUP BY column_name

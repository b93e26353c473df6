WITH counted AS (
    SELECT country, city, CAST(date_trunc('month', date) AS DATE) AS month, lower(trim(condition, ' ')) AS label,
           count(*) AS row_count
    FROM weather_silver
    WHERE date IS NOT NULL AND trim(condition, ' ') <> ''
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY country, city, month) AS share FROM counted

WITH counted AS (
    SELECT country, city, count(*) AS row_count, lower(nfc_normalize(trim(city, ' '))) AS folded
    FROM weather_silver
    WHERE city IS NOT NULL
    GROUP BY country, city
)
SELECT country, city, row_count,
       first_value(city) OVER (PARTITION BY country, folded ORDER BY row_count DESC, city) AS usual_city,
       count(*) OVER (PARTITION BY country, folded) AS spellings
FROM counted

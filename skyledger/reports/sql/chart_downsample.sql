WITH placed AS (
    SELECT *, date_trunc('hour', hour) AS clock_hour,
           date_diff('hour', min(date_trunc('hour', hour)) OVER (PARTITION BY country, city),
                     date_trunc('hour', hour)) AS i
    FROM weather_silver
    WHERE hour IS NOT NULL
), bucketed AS (
    SELECT *, CAST(300 * i // (max(i) OVER (PARTITION BY country, city) + 1) AS INTEGER) AS bucket FROM placed
)
SELECT country, city, bucket, min(clock_hour) AS first_hour, max(clock_hour) AS last_hour, min(hourly_temp) AS min_temp,
       max(hourly_temp) AS max_temp, min(hourly_humidity) AS min_humidity, max(hourly_humidity) AS max_humidity
FROM bucketed
GROUP BY ALL

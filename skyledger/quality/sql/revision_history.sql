WITH states AS (
    SELECT lat, lon, hour, load_ts, max(hourly_temp) AS hourly_temp, max(hourly_humidity) AS hourly_humidity
    FROM ${bronze_rows}
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    WINDOW loads AS (PARTITION BY lat, lon, hour ORDER BY load_ts)
    QUALIFY row_number() OVER loads = 1 OR hourly_temp IS DISTINCT FROM lag(hourly_temp) OVER loads
        OR hourly_humidity IS DISTINCT FROM lag(hourly_humidity) OVER loads
)
SELECT lat, lon, hour, CAST(row_number() OVER versions AS INTEGER) AS version, hourly_temp, hourly_humidity,
       load_ts AS valid_from, lead(load_ts) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY lat, lon, hour ORDER BY load_ts)

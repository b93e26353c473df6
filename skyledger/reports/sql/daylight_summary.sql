WITH timed AS (
    SELECT *, [CASE WHEN regexp_full_match(t, '(0[1-9]|1[0-2]):[0-5][0-9] (AM|PM)')
                    THEN CAST(try_strptime(t, '%I:%M %p') AS TIME) END FOR t IN [sunrise, sunset]] AS sun
    FROM weather_silver
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL
), judged AS (
    SELECT *, sun[1] < sun[2] AS has_day, CAST(hour AS TIME) >= sun[1] AND CAST(hour AS TIME) < sun[2] AS is_day
    FROM timed
)
SELECT lat, lon, date, sunrise, sunset,
       CAST(max(date_diff('minute', sun[1], sun[2])) FILTER (has_day) AS INTEGER) AS daylight_minutes,
       avg(hourly_temp) FILTER (has_day AND is_day) AS day_temp,
       avg(hourly_temp) FILTER (has_day AND NOT is_day) AS night_temp
FROM judged
GROUP BY ALL

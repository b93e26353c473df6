WITH daily AS ${day_temperatures}
SELECT later.lat, later.lon, CAST(date_trunc('month', later.date) AS DATE) AS month, count(*) AS paired_days,
       avg(later.day_temp) AS avg_temp, avg(earlier.day_temp) AS avg_temp_year_before
FROM daily later JOIN daily earlier
    ON later.lat = earlier.lat AND later.lon = earlier.lon AND year(later.date) = year(earlier.date) + 1
    AND month(later.date) = month(earlier.date) AND day(later.date) = day(earlier.date)
GROUP BY ALL

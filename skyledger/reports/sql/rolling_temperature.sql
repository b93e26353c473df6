SELECT *, avg(day_temp) OVER last_7 AS avg_7d, count(*) OVER last_7 AS days_7d,
       avg(day_temp) OVER last_30 AS avg_30d, count(*) OVER last_30 AS days_30d
FROM ${day_temperatures}
WINDOW last_7 AS (PARTITION BY lat, lon ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY lat, lon ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)

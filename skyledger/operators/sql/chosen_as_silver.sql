-- The silver columns of "chosen", which the caller defines.
SELECT date, hour, city, country, lat, lon, sunrise, sunset, avg_daily_temp, avg_daily_humidity, daily_uv,
       condition, hourly_temp, hourly_humidity, updated_at
FROM chosen

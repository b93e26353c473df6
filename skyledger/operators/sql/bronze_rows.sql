-- The hourly rows of bronze.
WITH documents AS (SELECT * FROM weather_bronze)
SELECT * FROM ${hourly_rows}

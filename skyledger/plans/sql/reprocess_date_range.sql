WITH chosen AS (
    SELECT * FROM ${bronze_rows}
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND date BETWEEN DATE '2025-12-01' AND DATE '2025-12-14'
    QUALIFY load_ts = max(load_ts) OVER (PARTITION BY lat, lon, date)
)
SELECT * FROM weather_silver ANTI JOIN chosen USING (lat, lon, date)
WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-14'
UNION ALL
SELECT DISTINCT * FROM ${chosen_as_silver}

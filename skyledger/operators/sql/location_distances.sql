-- The great-circle distance between locations at most two degrees of latitude apart, by brute force.
WITH places AS (
    SELECT DISTINCT lat, lon FROM weather_silver WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT a.lat, a.lon, b.lat AS other_lat, b.lon AS other_lon,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
FROM places a JOIN places b ON b.lat BETWEEN a.lat - 2 AND a.lat + 2

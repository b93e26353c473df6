WITH RECURSIVE links AS MATERIALIZED (
    SELECT lat, lon, other_lat, other_lon FROM ${location_distances} WHERE distance_km <= 3
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.lat, reachable.lon, links.other_lat, links.other_lon
    FROM reachable JOIN links ON reachable.other_lat = links.lat AND reachable.other_lon = links.lon
)
SELECT lat, lon, min(other_lat) AS site_lat, first(other_lon ORDER BY other_lat, other_lon) AS site_lon,
       count(*) AS site_size
FROM reachable
GROUP BY lat, lon

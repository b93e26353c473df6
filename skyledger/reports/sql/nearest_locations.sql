SELECT lat, lon,
       CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY round(distance_km, 9), other_lat, other_lon)
            AS INTEGER) AS neighbour_rank,
       other_lat AS neighbour_lat, other_lon AS neighbour_lon, distance_km
FROM ${location_distances}
WHERE distance_km <= 200 AND (lat <> other_lat OR lon <> other_lon)
QUALIFY neighbour_rank <= 3

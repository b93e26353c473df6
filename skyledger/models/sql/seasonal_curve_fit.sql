-- Least squares by elimination: take the cosine's share out of the value and the sine, then regress the rests.
WITH angles AS (
    SELECT *, cos(2 * pi() * (date - DATE '1970-01-01') / 365.25) AS cosine,
           sin(2 * pi() * (date - DATE '1970-01-01') / 365.25) AS sine
    FROM ${day_temperatures}
    QUALIFY count(*) OVER (PARTITION BY lat, lon) >= 90
), rests AS (
    SELECT *, day_temp - cosine * regr_slope(day_temp, cosine) OVER (PARTITION BY lat, lon) AS temp_rest,
           sine - cosine * regr_slope(sine, cosine) OVER (PARTITION BY lat, lon) AS sine_rest
    FROM angles
), with_c AS (
    SELECT *, regr_slope(temp_rest, sine_rest) OVER (PARTITION BY lat, lon) AS c FROM rests
), fitted AS (
    SELECT *, regr_slope(day_temp - c * sine, cosine) OVER (PARTITION BY lat, lon) AS b,
           regr_intercept(day_temp - c * sine, cosine) OVER (PARTITION BY lat, lon) AS a
    FROM with_c
)
SELECT lat, lon, count(*) AS days, max(a) AS mean_level, max(sqrt(b * b + c * c)) AS amplitude,
       sqrt(avg(pow(day_temp - a - b * cosine - c * sine, 2))) AS rmse
FROM fitted
GROUP BY lat, lon

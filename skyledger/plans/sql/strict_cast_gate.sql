SELECT load_ts, loads.documents, count(is_bad) AS hour_rows, count(*) FILTER (is_bad) AS bad_rows,
       min(source_file) FILTER (is_bad) AS first_bad_file, bad_rows = 0 AS accepted
FROM (SELECT load_ts, count(*) AS documents FROM weather_bronze GROUP BY load_ts) loads
LEFT JOIN ${bronze_rows} USING (load_ts)
GROUP BY load_ts, loads.documents

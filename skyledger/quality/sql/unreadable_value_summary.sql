SELECT value.name AS column_name, value.raw AS raw_value, count(*) AS row_count, count(DISTINCT source_file) AS files,
       min(source_file) AS example_file, min(load_ts) AS first_load, max(load_ts) AS last_load
FROM (SELECT source_file, load_ts, unnest(unreadable) AS value FROM ${bronze_rows})
GROUP BY ALL

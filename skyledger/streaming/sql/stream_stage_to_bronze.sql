-- All columns but load_ts, which is the time of the run.
SELECT file_path AS source_file, doc_index, payload, payload ->> '$.location.name' AS city,
       payload ->> '$.forecast.forecastday[0].date' AS first_date
FROM ${stage_documents}

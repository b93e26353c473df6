-- The hourly rows of the landed files, with the time of landing as load_ts.
WITH documents AS (SELECT payload, file_path AS source_file, modified_at AS load_ts FROM ${stage_documents})
SELECT * FROM ${hourly_rows}

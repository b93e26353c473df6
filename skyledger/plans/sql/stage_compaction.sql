SELECT folder_date, file_path AS source_file, doc_index, payload, payload ->> '$.location.name' AS city
FROM ${stage_documents}

SELECT file_path, doc_index, folder_date, list_min(dates) AS first_date, list_max(dates) AS last_date
FROM (SELECT *, json_extract_string(payload, '$.forecast.forecastday[*].date') AS dates FROM ${stage_documents})
WHERE list_count(dates) > 0 AND list_contains(dates, folder_date) IS NOT TRUE

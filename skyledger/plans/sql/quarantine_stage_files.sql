SELECT file_path, 0 AS doc_index, 'malformed' AS reason FROM stage_files WHERE NOT json_valid(body)
UNION ALL
SELECT file_path, doc_index,
       CASE WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(payload, '$.location') IS DISTINCT FROM 'OBJECT' THEN 'no_location'
            WHEN coalesce(json_array_length(payload, '$.forecast.forecastday'), 0) = 0 THEN 'no_forecast' END AS reason
FROM ${stage_documents}
WHERE reason IS NOT NULL

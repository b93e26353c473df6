SELECT file_path, doc_index, payload, payload ->> '$.location.name' AS city,
       payload ->> '$.forecast.forecastday[0].date' AS first_date
FROM ${stage_documents}
WHERE list_contains(string_split(file_path, '/')[:-2], 'date=2025-12-22')

-- One row per document of the landed files.
SELECT file_path, modified_at,
       coalesce([name[6:] FOR name IN string_split(file_path, '/')[:-2] IF starts_with(name, 'date=')][-1], 'unknown')
           AS folder_date,
       CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS doc_index,
       coalesce(CAST(unnest(items) AS VARCHAR), 'null') AS payload
FROM (
    SELECT file_path, modified_at,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                ELSE [json(body)] END AS items
    FROM stage_files
)

SELECT file_path,
       CASE WHEN last_load IS NULL THEN 'new' WHEN modified_at > last_load THEN 'changed'
            ELSE 'unchanged' END AS status,
       last_load, coalesce(loaded, 0) AS rows_before,
       CASE WHEN status = 'unchanged' THEN 0 ELSE coalesce(held, 0) END AS rows_added
FROM stage_files
LEFT JOIN (
    SELECT source_file AS file_path, max(load_ts) AS last_load, count(*) AS loaded FROM weather_bronze GROUP BY 1
) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS held FROM ${stage_documents} GROUP BY 1) USING (file_path)

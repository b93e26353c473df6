WITH files AS (
    SELECT file_path, response_id, coalesce(landed.body, earlier.body) AS content,
           CASE WHEN response_id IS NULL THEN 'kept' WHEN earlier.body IS NULL THEN 'added'
                ELSE 'replaced' END AS action
    FROM stage_files earlier FULL JOIN ${landed_responses} landed USING (file_path)
), means AS (
    SELECT *, (CASE WHEN json_valid(content) THEN content END) ->> '$.forecast.forecastday[0].day.avgtemp_c' AS numeral
    FROM files
)
SELECT file_path, action, response_id,
       CASE WHEN regexp_full_match(numeral, '[-+.0-9eE]+') THEN try_cast(numeral AS DOUBLE) END AS first_avg_temp
FROM means

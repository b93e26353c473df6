WITH scheduled AS (
    SELECT prefix, start.day, count(*) AS running
    FROM extract_configs JOIN (SELECT DISTINCT prefix, start_date AS day FROM extract_configs) start USING (prefix)
    WHERE start.day BETWEEN start_date AND coalesce(end_date, start.day)
    GROUP BY ALL
)
SELECT prefix, min(day) AS first_shared_date, max(running) AS most_configs
FROM scheduled
WHERE running > 1
GROUP BY prefix

WITH RECURSIVE visited AS (
    SELECT row_number() OVER () AS document, load_ts, '$' AS path, json(payload) AS node
    FROM weather_bronze
    WHERE json_valid(payload)
    UNION ALL
    SELECT document, load_ts, path || if(json_type(node) = 'ARRAY', '[]', '.' || member), coalesce(child, 'null')
    FROM (
        SELECT *, unnest(json_keys(node)) AS member,
               unnest(if(json_type(node) = 'ARRAY', json_extract(node, '$[*]'), json_extract(node, '$.*'))) AS child
        FROM visited
        WHERE json_type(node) IN ('ARRAY', 'OBJECT')
    )
)
SELECT path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
       count(*) AS occurrences, count(DISTINCT document) AS documents,
       min(load_ts) AS first_load, max(load_ts) AS last_load
FROM visited
GROUP BY 1, 2

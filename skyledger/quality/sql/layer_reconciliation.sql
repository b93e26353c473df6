WITH landed AS (SELECT date, lat, lon, hour FROM ${stage_rows}),
bronze AS (SELECT date, lat, lon, hour FROM ${bronze_rows}),
silver AS (SELECT date, lat, lon, hour FROM weather_silver),
tagged AS (
    SELECT 'stage' AS tag, * FROM landed
    UNION ALL SELECT 'bronze', * FROM bronze
    UNION ALL SELECT 'silver', * FROM silver
    UNION ALL
    SELECT 'unloaded', * FROM (FROM landed EXCEPT FROM bronze) WHERE lat + lon IS NOT NULL AND hour IS NOT NULL
    UNION ALL
    SELECT 'unmerged', * FROM (FROM bronze EXCEPT FROM silver) WHERE lat + lon IS NOT NULL AND hour IS NOT NULL
)
SELECT date, count(*) FILTER (tag = 'stage') AS stage_rows, count(*) FILTER (tag = 'bronze') AS bronze_rows,
       count(*) FILTER (tag = 'silver') AS silver_rows, count(*) FILTER (tag = 'unloaded') AS stage_not_in_bronze,
       count(*) FILTER (tag = 'unmerged') AS bronze_not_in_silver
FROM tagged
WHERE date IS NOT NULL
GROUP BY date

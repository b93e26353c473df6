WITH pending AS (
    SELECT * FROM ${bronze_rows}
    UNION ALL
    SELECT * FROM ${stage_rows} WHERE source_file NOT IN (SELECT source_file FROM weather_bronze)
), chosen AS (
    SELECT * FROM pending ANTI JOIN weather_silver USING (date, hour)
)
SELECT * FROM ${chosen_as_silver}

SELECT layer, CAST(generate_subscripts(definitions, 1) AS INTEGER) AS position,
       split_part(unnest(definitions), ' ', 1) AS column_name, split_part(unnest(definitions), ' ', 2) AS data_type,
       CAST(0 AS BIGINT) AS row_count
FROM (VALUES
    ('bronze', ['payload variant', 'source_file string', 'load_ts timestamp_ntz']),
    ('silver', ['date date', 'hour timestamp_ntz', 'city string', 'country string', 'lat double', 'lon double',
                'sunrise string', 'sunset string', 'avg_daily_temp double', 'avg_daily_humidity int',
                'daily_uv double', 'condition string', 'hourly_temp double', 'hourly_humidity int',
                'updated_at timestamp_ntz'])
) AS layers (layer, definitions)

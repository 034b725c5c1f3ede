WITH sizes AS (
    SELECT 'yellow_trips' AS table_name, count(*) AS row_count FROM yellow_trips
    UNION ALL SELECT 'green_trips', count(*) FROM green_trips
    UNION ALL SELECT 'fhv_trips', count(*) FROM fhv_trips
    UNION ALL SELECT 'taxi_zones', count(*) FROM taxi_zones
)
SELECT table_name, ordinal_position::BIGINT AS column_position, column_name,
       replace(replace(lower(data_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type, row_count
FROM information_schema.columns JOIN sizes USING (table_name)

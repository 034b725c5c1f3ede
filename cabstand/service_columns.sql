-- Each service's columns in order, as its trip table has them.
SELECT replace(table_name, '_trips', '') AS service, column_name, ordinal_position,
       replace(replace(lower(data_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type
FROM information_schema.columns
WHERE table_name IN ('yellow_trips', 'green_trips', 'fhv_trips') AND column_name <> 'file_name'

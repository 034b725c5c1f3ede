-- Every non-empty line of a listed file, with its fields by column name and what, if anything, is wrong with it.
WITH lines AS (
    SELECT line_id, file_name, csv_line, split_part(file_name, '_', 1) AS service,
           string_split(lower(header_line), ',') AS names, string_split(csv_line, ',') AS fields
    FROM csv_lines JOIN csv_files USING (file_name)
    WHERE csv_line <> ''
), cells AS (
    SELECT line_id, service, unnest(names) AS column_name, generate_subscripts(names, 1) AS place,
           nullif(nullif(unnest(fields), ''), 'N/A') AS field
    FROM lines
    WHERE len(names) = len(fields)
), checked AS (
    SELECT *, field IS NULL OR CASE data_type
                  WHEN 'bigint' THEN regexp_full_match(field, '-?[0-9]{1,18}(\.0+)?')
                  WHEN 'double' THEN regexp_full_match(field, '-?[0-9]*\.?[0-9]+')
                  WHEN 'timestamp_ntz' THEN
                      strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM field
                  ELSE true
              END AS fits
    FROM cells JOIN ${service_columns} USING (service, column_name)
), by_line AS (
    SELECT line_id, map_from_entries(list((column_name, field))) AS field,
           arg_min(column_name, place) FILTER (NOT fits) AS bad_column
    FROM checked
    GROUP BY line_id
)
SELECT line_id, file_name, service, csv_line, field, bad_column,
       regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_[0-9]{4}-[0-9]{2}\.csv\.gz') AS is_monthly,
       regexp_extract(file_name, '[0-9]{4}-[0-9]{2}') AS file_month,
       CASE WHEN len(names) <> len(fields) THEN 'field_count'
            WHEN bad_column LIKE '%datetime' THEN 'bad_timestamp'
            WHEN bad_column IS NOT NULL THEN 'bad_number'
       END AS reason
FROM lines LEFT JOIN by_line USING (line_id)

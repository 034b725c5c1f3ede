-- Every field of the lines that match their header's field count, with the forms that it is written in.
WITH records AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS row_no,
           string_split(csv_line, ',') AS fields
    FROM csv_lines JOIN csv_files USING (file_name)
    WHERE csv_line <> '' AND len(fields) = len(string_split(header_line, ','))
), cells AS (
    SELECT file_name, row_no, generate_subscripts(fields, 1) AS column_position,
           nullif(nullif(unnest(fields), ''), 'N/A') AS field
    FROM records
)
SELECT *, regexp_full_match(field, '-?[0-9]{1,18}') AS is_plain_integer,
       regexp_full_match(field, '-?[0-9]{1,18}(\.0+)?') AS is_integer,
       regexp_full_match(field, '-?[0-9]*\.?[0-9]+') AS is_double,
       coalesce(strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'), '') = field AS is_timestamp
FROM cells

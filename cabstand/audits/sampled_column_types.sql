-- What infer_schema_ddl returns, but for the text of the statement.
WITH forms AS ${audits/field_forms}, header_fields AS (
    SELECT file_name, generate_subscripts(string_split(header_line, ','), 1) AS column_position,
           unnest(string_split(header_line, ',')) AS column_name
    FROM csv_files
), types AS (
    SELECT file_name, column_position,
           CASE WHEN bool_and(is_plain_integer) THEN 'BIGINT'
                WHEN bool_and(is_double) THEN 'DOUBLE'
                WHEN bool_and(is_timestamp) THEN 'TIMESTAMP'
                ELSE 'STRING'
           END AS kind
    FROM header_fields LEFT JOIN (SELECT * FROM forms WHERE row_no <= 100) USING (file_name, column_position)
    GROUP BY ALL
), unfit AS (
    SELECT file_name, count(DISTINCT row_no) AS records
    FROM forms JOIN types USING (file_name, column_position)
    WHERE NOT CASE kind
        WHEN 'BIGINT' THEN is_integer WHEN 'DOUBLE' THEN is_double WHEN 'TIMESTAMP' THEN is_timestamp
    END
    GROUP BY file_name
)
SELECT file_name, string_agg(kind, ',' ORDER BY column_position) AS column_types,
       coalesce(any_value(records), 0) AS unfit_records
FROM types LEFT JOIN unfit USING (file_name)
GROUP BY file_name

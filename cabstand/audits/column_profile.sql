WITH cells AS (
    SELECT 'yellow_trips' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM yellow_trips) ON COLUMNS(*) INTO NAME column_name VALUE text)
    UNION ALL
    SELECT 'green_trips' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM green_trips) ON COLUMNS(*) INTO NAME column_name VALUE text)
    UNION ALL
    SELECT 'fhv_trips' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM fhv_trips) ON COLUMNS(*) INTO NAME column_name VALUE text)
), typed AS (
    SELECT *, CASE WHEN data_type IN ('bigint', 'double') THEN text::DOUBLE END AS number,
           CASE WHEN data_type = 'timestamp_ntz' THEN text::TIMESTAMP END AS instant
    FROM ${audits/describe_tables} LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name <> 'taxi_zones'
)
SELECT table_name, column_name, row_count, row_count - count(text) AS null_count,
       CASE WHEN data_type = 'double' THEN count(DISTINCT number) ELSE count(DISTINCT text) END AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, min(instant) AS min_time, max(instant) AS max_time,
       max(length(text)) FILTER (data_type = 'string') AS max_length
FROM typed
GROUP BY table_name, column_name, data_type, row_count

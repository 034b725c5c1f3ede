WITH numbers AS (
    FROM (SELECT file_name, COLUMNS(* EXCLUDE (
              file_name, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
          FROM yellow_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
), pairs AS (
    SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS previous_file
    FROM (SELECT DISTINCT file_name FROM yellow_trips)
    QUALIFY previous_file IS NOT NULL
), sides AS (
    SELECT pairs.*, column_name, value, numbers.file_name = pairs.file_name AS is_own
    FROM pairs JOIN numbers ON numbers.file_name IN (pairs.file_name, previous_file)
), gaps AS (
    SELECT *, count(value) FILTER (is_own) OVER up_to / nullif(count(value) FILTER (is_own) OVER series, 0)
              - count(value) FILTER (NOT is_own) OVER up_to
                / nullif(count(value) FILTER (NOT is_own) OVER series, 0) AS gap
    FROM sides
    WINDOW series AS (PARTITION BY file_name, column_name),
           up_to AS (PARTITION BY file_name, column_name ORDER BY value)
)
SELECT file_name, column_name, previous_file,
       avg((value IS NULL)::INT) FILTER (is_own) AS null_share,
       avg((value IS NULL)::INT) FILTER (NOT is_own) AS previous_null_share,
       max(abs(gap)) AS drift
FROM gaps
GROUP BY ALL

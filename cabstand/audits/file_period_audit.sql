WITH periods AS (
    SELECT file_name, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           nullif(regexp_extract(file_name, '^yellow_tripdata_([0-9]{4}-[0-9]{2})\.parquet$', 1), '') AS file_month,
           count(*) AS trips, min(tpep_pickup_datetime)::DATE AS first_day, max(tpep_pickup_datetime)::DATE AS last_day
    FROM yellow_trips
    GROUP BY ALL
)
SELECT file_name, pickup_month, file_month, date_diff('month', first_day, (file_month || '-01')::DATE) AS months_late,
       trips, first_day, last_day
FROM periods

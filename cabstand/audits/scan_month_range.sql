WITH histories(service, last_month) AS (
    VALUES ('yellow', DATE '2021-07-01'), ('green', DATE '2021-07-01'), ('fhv', DATE '2019-12-01')
), expected AS (
    SELECT service,
           strftime(unnest(generate_series(DATE '2019-01-01', last_month, INTERVAL 1 MONTH)), '%Y-%m') AS file_month
    FROM histories
), listed AS (
    SELECT file_name AS listed_name, count(*) FILTER (csv_line <> '') AS line_count
    FROM csv_files LEFT JOIN csv_lines USING (file_name)
    GROUP BY file_name
)
SELECT service, file_month, service || '_tripdata_' || file_month || '.csv.gz' AS file_name,
       listed_name IS NOT NULL AS is_present, line_count
FROM expected LEFT JOIN listed ON listed_name = service || '_tripdata_' || file_month || '.csv.gz'

WITH files AS (
    SELECT split_part(file_name, '_', 1) AS service, file_name, count(*) FILTER (csv_line <> '') AS line_count
    FROM csv_files LEFT JOIN csv_lines USING (file_name)
    WHERE regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_[0-9]{4}-[0-9]{2}\.csv\.gz')
    GROUP BY ALL
)
SELECT *,
       median(nullif(line_count, 0)) OVER (
           PARTITION BY service ORDER BY file_name ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
       ) AS usual_lines,
       CASE WHEN line_count = 0 THEN 'empty'
            WHEN line_count * 2 < usual_lines THEN 'low'
            WHEN line_count > usual_lines * 2 THEN 'high'
       END AS alert
FROM files

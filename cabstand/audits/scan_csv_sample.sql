SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS row_no,
       * EXCLUDE (line_id, is_monthly, file_month, file_name)
FROM ${operators/typed_yellow_lines}
WHERE starts_with(file_name, 'yellow_tripdata_')
QUALIFY row_no <= 100

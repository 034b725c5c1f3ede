SELECT line_id, file_name, reason, bad_column, csv_line
FROM ${operators/checked_lines}
WHERE is_monthly AND reason IS NOT NULL

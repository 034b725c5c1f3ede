SELECT min(file_name) AS file_name, * EXCLUDE (file_name), count(*) AS copies FROM yellow_trips GROUP BY ALL

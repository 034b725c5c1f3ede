SELECT * EXCLUDE (file_name) FROM yellow_trips WHERE abs(fare_amount) = 0

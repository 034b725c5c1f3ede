SELECT min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup FROM green_trips

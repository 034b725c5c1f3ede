SELECT trip_pickup_date_time::DATE AS pickup_date, count(*) AS rides,
       avg(date_diff('minute', trip_pickup_date_time, trip_dropoff_date_time)) AS mean_minutes
FROM ${plans/api_rides_replace_load}
WHERE trip_pickup_date_time IS NOT NULL AND trip_dropoff_date_time IS NOT NULL
GROUP BY ALL

SELECT count(*) AS rides, count(minutes) AS timed_rides, avg(minutes) AS mean_minutes
FROM (
    SELECT date_diff('minute', trip_pickup_date_time, trip_dropoff_date_time) AS minutes
    FROM ${plans/api_rides_replace_load}
)

WITH trips AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           pulocationid, dolocationid, trip_distance, total_amount
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, total_amount
    FROM green_trips
    UNION ALL
    SELECT 'fhv', pickup_datetime, dropoff_datetime, pulocationid, dolocationid, NULL, NULL
    FROM fhv_trips
)
SELECT service, strftime(pickup_datetime, '%Y-%m') AS pickup_month, pickup_datetime, dropoff_datetime,
       pulocationid, dolocationid, origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone,
       date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_minutes, trip_distance, total_amount
FROM trips
LEFT JOIN taxi_zones AS origin ON pulocationid = origin.locationid
LEFT JOIN taxi_zones AS destination ON dolocationid = destination.locationid

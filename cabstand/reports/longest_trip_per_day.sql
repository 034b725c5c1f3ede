SELECT lpep_pickup_datetime::DATE AS pickup_date, lpep_pickup_datetime AS pickup_datetime, trip_distance,
       origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone
FROM green_trips
LEFT JOIN taxi_zones AS origin ON pulocationid = origin.locationid
LEFT JOIN taxi_zones AS destination ON dolocationid = destination.locationid
WHERE lpep_pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY pickup_date
    ORDER BY trip_distance DESC, lpep_pickup_datetime, pulocationid NULLS LAST, dolocationid NULLS LAST
)

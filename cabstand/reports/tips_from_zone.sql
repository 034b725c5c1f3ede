SELECT green_trips.*, origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone,
       rank() OVER (ORDER BY tip_amount DESC NULLS FIRST) AS tip_rank
FROM green_trips
JOIN taxi_zones AS origin ON pulocationid = origin.locationid
JOIN taxi_zones AS destination ON dolocationid = destination.locationid
WHERE origin.zone_name = 'East Marrow North'
  AND lpep_pickup_datetime >= '2019-10-01' AND lpep_pickup_datetime < '2019-11-01'

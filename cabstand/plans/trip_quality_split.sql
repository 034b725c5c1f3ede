SELECT file_name,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
            WHEN tpep_dropoff_datetime <= tpep_pickup_datetime
                 OR tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR THEN 'bad_duration'
            WHEN (trip_distance > 0 AND trip_distance <= 200) IS NOT TRUE THEN 'bad_distance'
            WHEN (fare_amount > 0) IS NOT TRUE THEN 'bad_fare'
            WHEN origin.locationid IS NULL OR destination.locationid IS NULL THEN 'unknown_zone'
            ELSE 'valid'
       END AS verdict,
       count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM yellow_trips
LEFT JOIN taxi_zones AS origin ON pulocationid = origin.locationid
LEFT JOIN taxi_zones AS destination ON dolocationid = destination.locationid
GROUP BY ALL

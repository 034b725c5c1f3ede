SELECT origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       avg(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS mean_minutes,
       sum(tip_amount) FILTER (by_card) / sum(fare_amount) FILTER (by_card) AS card_tip_rate
FROM (SELECT *, payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL AS by_card FROM yellow_trips)
JOIN taxi_zones AS origin ON pulocationid = origin.locationid
JOIN taxi_zones AS destination ON dolocationid = destination.locationid
GROUP BY ALL

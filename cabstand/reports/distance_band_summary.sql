SELECT strftime(lpep_dropoff_datetime, '%Y-%m') AS dropoff_month,
       CASE WHEN trip_distance > 10 THEN 'over_10'
            WHEN trip_distance > 7 THEN '7_to_10'
            WHEN trip_distance > 3 THEN '3_to_7'
            WHEN trip_distance > 1 THEN '1_to_3'
            WHEN trip_distance <= 1 THEN 'up_to_1'
            ELSE 'unknown'
       END AS band,
       count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       avg(date_diff('minute', lpep_pickup_datetime, lpep_dropoff_datetime)) AS mean_minutes
FROM green_trips
GROUP BY ALL

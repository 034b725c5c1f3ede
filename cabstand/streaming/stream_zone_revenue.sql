SELECT lpep_pickup_datetime::DATE AS pickup_date, zone_name, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM green_trips JOIN taxi_zones ON pulocationid = locationid
WHERE lpep_pickup_datetime IS NOT NULL
GROUP BY ALL

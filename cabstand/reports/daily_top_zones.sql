SELECT tpep_pickup_datetime::DATE AS pickup_date, zone_name, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       rank() OVER (PARTITION BY pickup_date ORDER BY revenue DESC) AS revenue_rank
FROM yellow_trips JOIN taxi_zones ON pulocationid = locationid
WHERE tpep_pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
GROUP BY pickup_date, zone_name
QUALIFY revenue_rank <= 3

SELECT tpep_dropoff_datetime::DATE AS dropoff_date, vendorid, count(*) AS row_count,
       min(tpep_dropoff_datetime) AS first_dropoff, max(tpep_dropoff_datetime) AS last_dropoff,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM yellow_trips
GROUP BY ALL

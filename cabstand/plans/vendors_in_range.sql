SELECT DISTINCT unnest(['plain', 'partitioned']) AS layout, vendorid
FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-15'

WITH trips AS (
    SELECT service, field['pulocationid'] AS zone_text,
           coalesce(field['tpep_pickup_datetime'], field['lpep_pickup_datetime'], field['pickup_datetime']) AS pickup
    FROM ${operators/checked_lines}
    WHERE is_monthly AND reason IS NULL
)
SELECT pickup[:7] AS pickup_month, borough, service, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, borough) AS trip_share
FROM trips LEFT JOIN taxi_zones ON try_cast(zone_text AS DECIMAL(19, 0)) = locationid
WHERE pickup IS NOT NULL
GROUP BY pickup_month, borough, service

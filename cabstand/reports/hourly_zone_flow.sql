WITH ends AS (
    SELECT pulocationid AS locationid, tpep_pickup_datetime AS instant, -1 AS inflow FROM yellow_trips
    UNION ALL
    SELECT dolocationid, tpep_dropoff_datetime, 1 FROM yellow_trips
)
SELECT locationid, isodow(instant) AS iso_weekday, hour(instant) AS hour_of_day,
       count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
       sum(inflow)::BIGINT AS net_inflow
FROM ends
WHERE locationid IS NOT NULL AND instant IS NOT NULL
GROUP BY ALL

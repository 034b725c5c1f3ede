WITH trips AS (
    SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM yellow_trips
    WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOUR
), changes AS (
    SELECT unnest([pickup, dropoff, dropoff::DATE::TIMESTAMP]) AS instant, unnest([1, -1, 0]) AS change FROM trips
), levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant)::BIGINT AS under_way FROM changes GROUP BY instant
)
SELECT instant::DATE AS trip_date, under_way AS peak_trips, instant AS peak_time
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1

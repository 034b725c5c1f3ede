WITH trips AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, * FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service, lpep_pickup_datetime AS pickup, * FROM green_trips
), gaps AS (
    SELECT *, CAST(total_amount AS DECIMAL(18, 2)) - list_sum(CAST([
                  0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
                  congestion_surcharge
              ] AS DECIMAL(18, 2)[])) AS gap
    FROM trips
    WHERE total_amount IS NOT NULL
)
SELECT service, strftime(pickup, '%Y-%m') AS pickup_month, vendorid, count(*) AS billed_trips,
       count(*) FILTER (gap <> 0) AS mismatched_trips,
       sum(greatest(gap, 0))::DOUBLE AS overbilled, sum(greatest(-gap, 0))::DOUBLE AS underbilled
FROM gaps
GROUP BY ALL

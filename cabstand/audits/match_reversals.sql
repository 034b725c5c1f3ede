WITH sides AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           abs(CAST(total_amount AS DECIMAL(18, 2))) AS amount,
           count(*) FILTER (total_amount > 0) AS charges, count(*) FILTER (total_amount < 0) AS reversals
    FROM yellow_trips
    GROUP BY ALL
)
SELECT * REPLACE (amount::DOUBLE AS amount), greatest(reversals - charges, 0) AS unmatched_reversals,
       (amount * (charges - reversals))::DOUBLE AS net_amount
FROM sides
WHERE reversals > 0 AND amount > 0

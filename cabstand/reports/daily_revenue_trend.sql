WITH daily AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_date,
           coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS taken
    FROM yellow_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT today.pulocationid, today.pickup_date, today.taken::DOUBLE AS revenue,
       (sum(earlier.taken) FILTER (earlier.pickup_date > today.pickup_date - 7))::DOUBLE AS revenue_7d,
       (sum(earlier.taken) FILTER (earlier.pickup_date >= date_trunc('month', today.pickup_date)))::DOUBLE
           AS month_to_date,
       (today.taken - sum(earlier.taken) FILTER (earlier.pickup_date = today.pickup_date - 7))::DOUBLE AS week_change
FROM daily AS today
JOIN daily AS earlier ON earlier.pulocationid = today.pulocationid AND earlier.pickup_date <= today.pickup_date
GROUP BY today.pulocationid, today.pickup_date, today.taken

WITH zones AS (
    SELECT pulocationid, count(*) AS trips, list(fare_amount ORDER BY fare_amount) AS fares
    FROM yellow_trips
    WHERE fare_amount > 0
    GROUP BY pulocationid
), ranked AS (
    SELECT *, fares[(25 * trips + 99) // 100] AS p25, fares[(50 * trips + 99) // 100] AS p50,
           fares[(75 * trips + 99) // 100] AS p75, fares[(99 * trips + 99) // 100] AS p99
    FROM zones
)
SELECT * EXCLUDE (fares),
       len([fare FOR fare IN fares IF round(fare * 100) > 4 * round(p75 * 100) - 3 * round(p25 * 100)]) AS high_fares
FROM ranked

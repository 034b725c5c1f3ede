WITH takings AS (
    SELECT zone_name, sum(CAST(total_amount AS DECIMAL(18, 2))) AS taken
    FROM green_trips JOIN taxi_zones ON pulocationid = locationid
    WHERE lpep_pickup_datetime >= '2019-10-18' AND lpep_pickup_datetime < '2019-10-19'
    GROUP BY zone_name
)
SELECT zone_name, taken::DOUBLE AS total_amount, rank() OVER (ORDER BY taken DESC) AS revenue_rank
FROM takings
WHERE taken >= 13000

WITH best AS (
    SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month,
           origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone, tip_amount AS top_tip
    FROM green_trips
    JOIN taxi_zones AS origin ON pulocationid = origin.locationid
    JOIN taxi_zones AS destination ON dolocationid = destination.locationid
    WHERE lpep_pickup_datetime IS NOT NULL AND tip_amount > 0
    QUALIFY tip_amount = max(tip_amount) OVER (PARTITION BY pickup_month, pickup_zone)
)
SELECT *, count(*) AS trips FROM best GROUP BY ALL

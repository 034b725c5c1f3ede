WITH trips AS (
    SELECT service, pulocationid, dolocationid, count(*) OVER (PARTITION BY service) AS service_trips
    FROM ${plans/all_services_fact}
), ends AS (
    SELECT service, service_trips, unnest(['pickup', 'dropoff']) AS zone_role,
           unnest([pulocationid, dolocationid]) AS locationid
    FROM trips
)
SELECT service, zone_role, locationid, count(*) AS trips, count(*) / service_trips AS trip_share
FROM ends ANTI JOIN taxi_zones USING (locationid)
GROUP BY service, zone_role, locationid, service_trips

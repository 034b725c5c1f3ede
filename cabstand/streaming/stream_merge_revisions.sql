WITH master AS (
    SELECT *, row(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS trip
    FROM yellow_trips
), revisions AS (
    SELECT DISTINCT *, row(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS trip
    FROM yellow_revisions
), newest AS (
    SELECT * FROM revisions QUALIFY revision_id = max(revision_id) OVER (PARTITION BY trip)
)
SELECT newest.* EXCLUDE (trip) FROM newest LEFT JOIN master ON newest.trip IS NOT DISTINCT FROM master.trip
UNION ALL
SELECT NULL, master.* EXCLUDE (trip) FROM master ANTI JOIN newest ON newest.trip IS NOT DISTINCT FROM master.trip

WITH versions AS (
    SELECT NULL::BIGINT AS from_revision, * FROM yellow_trips
    UNION ALL
    SELECT DISTINCT * FROM yellow_revisions
)
SELECT from_revision,
       (SELECT min(revision_id)
        FROM yellow_revisions AS later
        WHERE (from_revision IS NULL OR revision_id > from_revision)
          AND later.vendorid IS NOT DISTINCT FROM versions.vendorid
          AND later.tpep_pickup_datetime IS NOT DISTINCT FROM versions.tpep_pickup_datetime
          AND later.tpep_dropoff_datetime IS NOT DISTINCT FROM versions.tpep_dropoff_datetime
          AND later.pulocationid IS NOT DISTINCT FROM versions.pulocationid
          AND later.dolocationid IS NOT DISTINCT FROM versions.dolocationid) AS until_revision,
       * EXCLUDE (from_revision)
FROM versions

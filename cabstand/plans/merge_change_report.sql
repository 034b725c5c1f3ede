WITH master AS (
    SELECT *, row(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS trip
    FROM yellow_trips
), revisions AS (
    SELECT DISTINCT *, row(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS trip
    FROM yellow_revisions
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY trip) AS versions
    FROM revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY trip)
), compared AS (
    SELECT revision_id, versions, m.file_name IS NOT NULL AS is_stored,
           coalesce(CAST(r.total_amount AS DECIMAL(18, 2)), 0)
               - coalesce(CAST(m.total_amount AS DECIMAL(18, 2)), 0) AS gain,
           [
               CASE WHEN r.congestion_surcharge IS DISTINCT FROM m.congestion_surcharge THEN 'congestion_surcharge' END,
               CASE WHEN r.extra IS DISTINCT FROM m.extra THEN 'extra' END,
               CASE WHEN r.fare_amount IS DISTINCT FROM m.fare_amount THEN 'fare_amount' END,
               CASE WHEN r.improvement_surcharge IS DISTINCT FROM m.improvement_surcharge
                    THEN 'improvement_surcharge' END,
               CASE WHEN r.mta_tax IS DISTINCT FROM m.mta_tax THEN 'mta_tax' END,
               CASE WHEN r.passenger_count IS DISTINCT FROM m.passenger_count THEN 'passenger_count' END,
               CASE WHEN r.payment_type IS DISTINCT FROM m.payment_type THEN 'payment_type' END,
               CASE WHEN r.ratecodeid IS DISTINCT FROM m.ratecodeid THEN 'ratecodeid' END,
               CASE WHEN r.store_and_fwd_flag IS DISTINCT FROM m.store_and_fwd_flag THEN 'store_and_fwd_flag' END,
               CASE WHEN r.tip_amount IS DISTINCT FROM m.tip_amount THEN 'tip_amount' END,
               CASE WHEN r.tolls_amount IS DISTINCT FROM m.tolls_amount THEN 'tolls_amount' END,
               CASE WHEN r.total_amount IS DISTINCT FROM m.total_amount THEN 'total_amount' END,
               CASE WHEN r.trip_distance IS DISTINCT FROM m.trip_distance THEN 'trip_distance' END
           ] AS differing
    FROM newest AS r LEFT JOIN master AS m ON r.trip IS NOT DISTINCT FROM m.trip
), changes AS (
    SELECT revision_id, versions, count(*) FILTER (is_stored) AS master_rows,
           list_sort(list_distinct(flatten(list(differing) FILTER (is_stored)))) AS changed, sum(gain) AS gain
    FROM compared
    GROUP BY revision_id, versions
)
SELECT revision_id, versions, master_rows, coalesce(array_to_string(changed, ','), '') AS changed_columns,
       CASE WHEN master_rows = 0 THEN 'insert' WHEN len(changed) > 0 THEN 'update' ELSE 'unchanged' END AS merge_action,
       gain::DOUBLE AS revenue_change
FROM changes

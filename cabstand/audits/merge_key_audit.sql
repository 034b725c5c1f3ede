WITH candidates(candidate, width) AS (
    VALUES ('vendor_pickup', 2), ('vendor_times', 3), ('vendor_times_zones', 5), ('vendor_times_zones_total', 6),
           ('all_columns', 18)
), trips AS (
    -- The columns as text, ordered so that every candidate is a prefix.
    SELECT [vendorid::VARCHAR, tpep_pickup_datetime::VARCHAR, tpep_dropoff_datetime::VARCHAR]
           || [(CASE WHEN number = 0 THEN 0 ELSE number END)::VARCHAR FOR number IN [
                  pulocationid, dolocationid, total_amount, passenger_count, trip_distance, ratecodeid, payment_type,
                  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge
              ]]
           || [store_and_fwd_flag] AS texts
    FROM yellow_trips
), keys AS (
    SELECT width, texts[:width] AS key, count(*) AS size
    FROM (SELECT texts, unnest([2, 3, 5, 6, 18]) AS width FROM trips)
    GROUP BY ALL
)
SELECT candidate, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS distinct_keys,
       count(*) FILTER (size > 1) AS repeated_keys, coalesce(max(size), 0) AS largest_group,
       coalesce(sum(size) FILTER (list_count(key) < width), 0)::BIGINT AS null_rows, repeated_keys = 0 AS is_unique
FROM candidates LEFT JOIN keys USING (width)
GROUP BY candidate

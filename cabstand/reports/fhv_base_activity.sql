SELECT translate(nullif(trim(dispatching_base_num, ' '), ''),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base_number,
       strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips, count(sr_flag) AS shared_trips,
       count(*) FILTER (pulocationid IS NULL) AS unlocated_trips,
       count(DISTINCT pickup_datetime::DATE) AS active_days, count(DISTINCT pulocationid) AS pickup_zones
FROM fhv_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL

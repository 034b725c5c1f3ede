WITH rides AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '[0-9-]{10}[ T][0-9:]{8}(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN try_strptime(replace(text[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
                  - coalesce(try_cast(ltrim(text[20:], '+') || ':00' AS INTERVAL), INTERVAL 0 MINUTE)
        END
        FOR text IN [ride ->> 'Trip_Pickup_DateTime', ride ->> 'Trip_Dropoff_DateTime']
    ] AS times
    FROM ${operators/live_rides}
)
SELECT feed_id, page_number, ride_index,
       CASE WHEN json_type(ride, 'vendor_name') = 'VARCHAR' THEN ride ->> 'vendor_name' END AS vendor_name,
       times[1] AS trip_pickup_date_time,
       times[2] AS trip_dropoff_date_time,
       CASE WHEN json_type(ride, 'Passenger_Count') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(ride ->> 'Passenger_Count' AS BIGINT) END AS passenger_count,
       CASE WHEN json_type(ride, 'Trip_Distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (ride ->> 'Trip_Distance')::DOUBLE END AS trip_distance,
       CASE WHEN json_type(ride, '$.Payment.Type') = 'VARCHAR' THEN ride ->> '$.Payment.Type' END AS payment__type,
       CASE WHEN json_type(ride, '$.Payment.Fare_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (ride ->> '$.Payment.Fare_Amt')::DOUBLE END AS payment__fare_amt,
       CASE WHEN json_type(ride, '$.Payment.Tip_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (ride ->> '$.Payment.Tip_Amt')::DOUBLE END AS payment__tip_amt,
       CASE WHEN json_type(ride, 'driverNote') = 'VARCHAR' THEN ride ->> 'driverNote' END AS driver_note
FROM rides

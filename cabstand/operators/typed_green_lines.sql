-- The well-formed lines of the green files, typed.
WITH usable AS MATERIALIZED (SELECT * FROM ${operators/checked_lines} WHERE service = 'green' AND reason IS NULL)
SELECT line_id, is_monthly, file_month, file_name,
       field['vendorid']::DECIMAL(19, 0)::BIGINT AS vendorid,
       field['lpep_pickup_datetime']::TIMESTAMP AS lpep_pickup_datetime,
       field['lpep_dropoff_datetime']::TIMESTAMP AS lpep_dropoff_datetime,
       field['store_and_fwd_flag'] AS store_and_fwd_flag,
       field['ratecodeid']::DECIMAL(19, 0)::BIGINT AS ratecodeid,
       field['pulocationid']::DECIMAL(19, 0)::BIGINT AS pulocationid,
       field['dolocationid']::DECIMAL(19, 0)::BIGINT AS dolocationid,
       field['passenger_count']::DECIMAL(19, 0)::BIGINT AS passenger_count,
       field['trip_distance']::DOUBLE AS trip_distance,
       field['fare_amount']::DOUBLE AS fare_amount,
       field['extra']::DOUBLE AS extra,
       field['mta_tax']::DOUBLE AS mta_tax,
       field['tip_amount']::DOUBLE AS tip_amount,
       field['tolls_amount']::DOUBLE AS tolls_amount,
       field['ehail_fee']::DOUBLE AS ehail_fee,
       field['improvement_surcharge']::DOUBLE AS improvement_surcharge,
       field['total_amount']::DOUBLE AS total_amount,
       field['payment_type']::DECIMAL(19, 0)::BIGINT AS payment_type,
       field['trip_type']::DECIMAL(19, 0)::BIGINT AS trip_type,
       field['congestion_surcharge']::DOUBLE AS congestion_surcharge
FROM usable

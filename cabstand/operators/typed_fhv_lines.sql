-- The well-formed lines of the fhv files, typed.
WITH usable AS MATERIALIZED (SELECT * FROM ${operators/checked_lines} WHERE service = 'fhv' AND reason IS NULL)
SELECT line_id, is_monthly, file_month, file_name,
       field['dispatching_base_num'] AS dispatching_base_num,
       field['pickup_datetime']::TIMESTAMP AS pickup_datetime,
       field['dropoff_datetime']::TIMESTAMP AS dropoff_datetime,
       field['pulocationid']::DECIMAL(19, 0)::BIGINT AS pulocationid,
       field['dolocationid']::DECIMAL(19, 0)::BIGINT AS dolocationid,
       field['sr_flag']::DECIMAL(19, 0)::BIGINT AS sr_flag,
       field['affiliated_base_number'] AS affiliated_base_number
FROM usable

WITH lists AS (
    SELECT *, json_extract(ride, '$.Surcharges[*]') AS surcharges FROM ${operators/live_rides}
), elements AS (
    SELECT feed_id, page_number, ride_index, generate_subscripts(surcharges, 1) - 1 AS list_index,
           unnest(surcharges) AS surcharge
    FROM lists
)
SELECT * EXCLUDE (surcharge),
       CASE WHEN json_type(surcharge, 'Kind') = 'VARCHAR' THEN surcharge ->> 'Kind' END AS kind,
       CASE WHEN json_type(surcharge, 'Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (surcharge ->> 'Amt')::DOUBLE END AS amt
FROM elements

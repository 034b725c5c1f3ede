WITH RECURSIVE dispatches AS (
    SELECT nullif(upper(regexp_extract(dispatching_base_num, '^ *([A-Za-z][0-9]+) *$', 1)), '') AS sender,
           nullif(upper(regexp_extract(affiliated_base_number, '^ *([A-Za-z][0-9]+) *$', 1)), '') AS holder
    FROM fhv_trips
), links AS (
    SELECT sender AS base, holder AS neighbour FROM dispatches UNION SELECT holder, sender FROM dispatches
), reach(base_number, member) AS (
    SELECT base, base FROM links WHERE base IS NOT NULL
    UNION
    SELECT base_number, neighbour FROM reach JOIN links ON member = base WHERE neighbour IS NOT NULL
)
SELECT base_number, min(member) AS group_id, count(DISTINCT member) AS group_size,
       (SELECT count(*) FROM dispatches WHERE sender = base_number) AS dispatched_trips
FROM reach
GROUP BY base_number

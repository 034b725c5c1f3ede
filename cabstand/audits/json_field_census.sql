WITH RECURSIVE found(feed_id, page_number, ride_index, field_path, content) AS (
    SELECT feed_id, page_number, ride_index, member.key, member.value
    FROM ${operators/live_rides}, json_each(ride) AS member
    UNION ALL
    SELECT feed_id, page_number, ride_index,
           field_path || CASE WHEN json_type(content) = 'ARRAY' THEN '[]' ELSE '.' || member.key END, member.value
    FROM found, json_each(content) AS member
    WHERE json_type(content) IN ('ARRAY', 'OBJECT')
)
SELECT field_path,
       CASE WHEN json_type(content) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(content) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(content)), 'null')
       END AS json_type,
       count(*) AS occurrences, count(DISTINCT (feed_id, page_number, ride_index)) AS rides
FROM found
GROUP BY ALL

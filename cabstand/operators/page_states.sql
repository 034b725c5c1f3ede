-- Every saved page once, with its state and the first page of its feed that is not filled.
WITH parsed AS (
    SELECT DISTINCT feed_id, page_number, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM ride_pages
), states AS (
    SELECT *, CASE WHEN json_type(page) IS DISTINCT FROM 'ARRAY' THEN 'broken'
                   WHEN json_array_length(page) = 0 THEN 'empty'
                   WHEN list_distinct(json_type(page, '$[*]')) = ['OBJECT'] THEN 'filled'
                   ELSE 'broken'
              END AS state
    FROM parsed
), unbroken AS (
    SELECT feed_id, page_number
    FROM states
    WHERE state = 'filled' AND page_number >= 1
    QUALIFY page_number = row_number() OVER (PARTITION BY feed_id ORDER BY page_number)
)
SELECT *, 1 + (SELECT count(*) FROM unbroken WHERE unbroken.feed_id = states.feed_id) AS end_page
FROM states

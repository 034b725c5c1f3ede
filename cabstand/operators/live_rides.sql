-- Every ride on a live page, as JSON.
SELECT feed_id, page_number, generate_subscripts(rides, 1) - 1 AS ride_index, unnest(rides) AS ride
FROM (SELECT *, json_extract(page, '$[*]') AS rides FROM ${operators/page_states})
WHERE page_number >= 1 AND page_number < end_page

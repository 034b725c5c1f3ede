SELECT feed_id, end_page - 1 AS live_pages,
       coalesce(sum(json_array_length(page)) FILTER (page_number >= 1 AND page_number < end_page), 0)::BIGINT AS rides,
       coalesce(any_value(state) FILTER (page_number = end_page), 'absent') AS end_reason,
       count(*) FILTER (page_number > end_page) AS stale_pages
FROM ${operators/page_states}
GROUP BY feed_id, end_page

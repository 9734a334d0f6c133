SELECT session_id, page_id AS from_page, next_page AS to_page, count(*) AS hop_count,
    sum(dwell_ms)::BIGINT AS dwell_ms
FROM session_rows WHERE next_page IS NOT NULL GROUP BY ALL

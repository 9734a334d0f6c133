SELECT session_id, page_id, count(*) AS dwell_count, sum(dwell_ms)::BIGINT AS dwell_ms
FROM session_rows WHERE next_page IS NOT NULL GROUP BY ALL

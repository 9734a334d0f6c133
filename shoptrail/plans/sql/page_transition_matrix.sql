SELECT page_id AS from_page, next_page AS to_page, count(*) AS hop_count,
    count(DISTINCT session_id) AS session_count, count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share,
    (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
FROM session_rows WHERE next_page IS NOT NULL GROUP BY page_id, next_page

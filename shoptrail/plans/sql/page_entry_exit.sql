SELECT page_id, count(*) AS views, count(*) FILTER (position = 1) AS entries,
    count(*) FILTER (next_page IS NULL) AS exits, count(*) FILTER (position = 1 AND next_page IS NULL) AS bounces,
    exits / views * 100 AS exit_rate_pct, bounces / nullif(entries, 0) * 100 AS bounce_rate_pct
FROM session_rows GROUP BY page_id

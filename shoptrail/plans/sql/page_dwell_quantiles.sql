SELECT page_id, len(dwells) AS dwell_count, dwells[(len(dwells) * 50 + 99) // 100] AS p50_ms,
    dwells[(len(dwells) * 90 + 99) // 100] AS p90_ms, dwells[(len(dwells) * 99 + 99) // 100] AS p99_ms
FROM (SELECT page_id, list(dwell_ms ORDER BY dwell_ms) AS dwells
      FROM session_rows WHERE next_page IS NOT NULL GROUP BY page_id)

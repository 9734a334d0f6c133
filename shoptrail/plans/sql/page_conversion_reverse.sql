WITH backward AS (
    SELECT page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY ts DESC, page_id DESC) AS to_page
    FROM actions WHERE session_id IS NOT NULL AND in_period
)
SELECT from_page, to_page, count(*) AS hop_count, from_views, count(*) / from_views * 100 AS rate_pct
FROM backward JOIN period_views USING (from_page)
WHERE from_page BETWEEN 1 AND 6 AND to_page - 1 = from_page GROUP BY from_page, to_page, from_views

WITH admitted AS (
    SELECT task_id, flow, session_id, ts, page_id AS from_page
    FROM runnable_tasks
    JOIN actions ON (low IS NULL OR ts IS NOT NULL AND action_time >= low)
        AND (high IS NULL OR ts IS NOT NULL AND action_time <= high)
), hops AS (
    SELECT *, lead(from_page) OVER (PARTITION BY task_id, session_id ORDER BY ts, from_page) AS to_page
    FROM admitted WHERE session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT task_id, from_page, to_page, count(*) AS hop_count, from_views, count(*) / from_views * 100 AS rate_pct
FROM hops JOIN (SELECT task_id, from_page, count(*) AS from_views FROM admitted GROUP BY ALL) USING (task_id, from_page)
WHERE contains(',' || flow || ',', ',' || from_page || ',' || to_page || ',')
GROUP BY task_id, from_page, to_page, from_views

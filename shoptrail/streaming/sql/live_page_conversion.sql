WITH hops AS (
    SELECT ts::DATE AS action_day, page_id AS from_page, next_page AS to_page, count(*) AS hop_count
    FROM session_rows WHERE page_id BETWEEN 1 AND 6 AND next_page::HUGEINT - 1 = page_id GROUP BY ALL
), views AS (
    SELECT ts::DATE AS action_day, page_id AS from_page, count(*) AS from_views FROM actions GROUP BY ALL
)
SELECT *, hop_count / from_views * 100 AS rate_pct FROM hops JOIN views USING (action_day, from_page)

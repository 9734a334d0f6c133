WITH marks AS (
    SELECT session_id, ts, min(keyword) AS keyword FROM searches WHERE session_id IS NOT NULL GROUP BY ALL
), credited AS (
    SELECT keyword, click_category_id, count(*) AS n
    FROM (SELECT * FROM session_rows WHERE kind = 'click') click
    ASOF JOIN marks ON click.session_id = marks.session_id AND click.ts > marks.ts GROUP BY ALL
)
SELECT keyword, search_count, coalesce(sum(n), 0)::BIGINT AS click_count,
    first(click_category_id ORDER BY n DESC, click_category_id) AS top_category_id
FROM (SELECT keyword, count(*) AS search_count FROM searches WHERE session_id IS NOT NULL GROUP BY ALL)
LEFT JOIN credited USING (keyword) GROUP BY keyword, search_count

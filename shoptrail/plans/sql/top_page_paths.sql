WITH paths AS (
    SELECT session_id, page_id || ',' || lead(page_id, 1) OVER trail || ',' || lead(page_id, 2) OVER trail
        || ',' || lead(page_id, 3) OVER trail AS path
    FROM session_rows WHERE next_page IS DISTINCT FROM page_id
    WINDOW trail AS (PARTITION BY session_id ORDER BY position)
)
SELECT path, count(*) AS occurrences, count(DISTINCT session_id) AS session_count,
    row_number() OVER (ORDER BY count(*) DESC, path)::INT AS rank
FROM paths WHERE path IS NOT NULL GROUP BY path QUALIFY rank <= 100

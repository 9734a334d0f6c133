WITH trails AS (
    SELECT string_agg(CASE WHEN page_id BETWEEN 1 AND 7 THEN page_id ELSE 0 END, '' ORDER BY position) AS trail
    FROM session_rows GROUP BY session_id
)
SELECT step::INT AS step, step AS page_id,
    (SELECT count(*) FROM trails
     WHERE regexp_matches(trail, array_to_string(range(1, step + 1), '.*'))) AS sessions_in_order,
    (SELECT count(*) FROM trails WHERE contains(trail, left('1234567', step))) AS sessions_direct
FROM range(1, 8) steps(step)

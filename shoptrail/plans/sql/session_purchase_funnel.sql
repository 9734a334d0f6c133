WITH clicked AS (
    SELECT *, min(ts) FILTER (kind = 'click') OVER (PARTITION BY session_id) AS first_click FROM session_rows
), stages AS (
    SELECT min(ts)::DATE AS start_date, min(first_click) AS clicked_at,
        min(ts) FILTER (kind = 'order' AND ts >= first_click) AS ordered_at,
        max(ts) FILTER (kind = 'pay') AS last_paid_at
    FROM clicked GROUP BY session_id
)
SELECT start_date, count(*) AS sessions, count(clicked_at) AS clicked, count(ordered_at) AS ordered,
    count(*) FILTER (last_paid_at >= ordered_at) AS paid
FROM stages GROUP BY start_date

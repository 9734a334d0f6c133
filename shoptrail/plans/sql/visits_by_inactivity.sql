WITH gaps AS (
    SELECT *, coalesce(date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) > 1800, true) AS opens
    FROM actions WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM gaps
)
SELECT user_id, visit_no, min(ts) AS start_time, max(ts) AS end_time, count(*) AS action_count,
    count(DISTINCT session_id) AS session_count
FROM numbered GROUP BY ALL

WITH gaps AS (
    SELECT *, coalesce(event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) > 60000, true) AS opens
    FROM ad_clicks
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ms) AS run FROM gaps
)
SELECT user_id, min(event_time) AS first_click, max(event_time) AS last_click, count(*) AS click_count,
    count(DISTINCT ad_id) AS ad_count
FROM numbered GROUP BY user_id, run HAVING count(*) >= 5

WITH spans AS (
    SELECT min(ts) AS opened, max(ts) AS closed FROM session_rows GROUP BY session_id
), covered AS (
    SELECT *, unnest(generate_series(date_trunc('hour', opened), closed, INTERVAL 1 HOUR)) AS hour_start FROM spans
), levels AS (
    -- The number of open sessions peaks at the start of the hour or when a session opens.
    SELECT hour_start, moment, count(*) AS level
    FROM (SELECT DISTINCT hour_start, greatest(opened, hour_start) AS moment FROM covered)
    JOIN covered USING (hour_start) WHERE moment BETWEEN opened AND closed GROUP BY ALL
)
SELECT hour_start, count(*) AS open_sessions, count(*) FILTER (opened >= hour_start) AS started_sessions,
    peak_sessions
FROM covered JOIN (SELECT hour_start, max(level) AS peak_sessions FROM levels GROUP BY ALL) USING (hour_start)
GROUP BY hour_start, peak_sessions

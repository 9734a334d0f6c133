WITH RECURSIVE present AS (
    SELECT DISTINCT ad_id, area, city, event_ms // 1000 AS moment, user_id FROM ad_clicks
), links AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS partner
    FROM present a JOIN present b USING (ad_id, area, city, moment)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 3
), reached AS (
    SELECT user_id, partner FROM links
    UNION SELECT reached.user_id, links.partner FROM reached JOIN links ON links.user_id = reached.partner
)
SELECT user_id, min(partner) AS ring_id, count(*) AS ring_size,
    count(*) FILTER (partner IN (SELECT user_id FROM ad_blacklist)) AS listed_members
FROM reached GROUP BY user_id

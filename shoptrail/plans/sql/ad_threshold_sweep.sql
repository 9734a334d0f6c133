WITH peaks AS (
    SELECT max(click_count) AS peak, sum(click_count) AS n FROM user_ad_counts GROUP BY user_id
)
SELECT threshold, count(*) AS users_at_least, count(*) FILTER (peak > threshold) AS users_above,
    sum(n)::BIGINT AS their_clicks, sum(n) / (SELECT count(*) FROM ad_clicks) * 100 AS click_share_pct
FROM (SELECT DISTINCT peak AS threshold FROM peaks) JOIN peaks ON peak >= threshold GROUP BY threshold

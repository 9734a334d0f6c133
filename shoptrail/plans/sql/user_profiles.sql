WITH shop AS (
    SELECT user_id, count(DISTINCT session_id) AS session_count, count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
        max(ts) AS last_seen
    FROM user_info LEFT JOIN actions USING (user_id) GROUP BY user_id
)
SELECT user_id, session_count, click_count, order_count, pay_count,
    (SELECT click_category_id FROM actions WHERE actions.user_id = shop.user_id AND kind = 'click'
     GROUP BY ALL ORDER BY count(*) DESC, click_category_id LIMIT 1) AS top_category_id,
    last_seen,
    (SELECT count(*) FROM ad_clicks WHERE ad_clicks.user_id = shop.user_id::VARCHAR) AS ad_click_count,
    user_id::VARCHAR IN (SELECT user_id FROM ad_blacklist) AS blacklisted
FROM shop

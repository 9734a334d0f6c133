WITH placed AS (
    SELECT row_number() OVER () AS order_no, user_id::VARCHAR AS user_id, ts
    FROM actions WHERE kind = 'order' AND ts IS NOT NULL
), credited AS (
    SELECT user_id, first(ad_id ORDER BY event_ms DESC, record_id DESC) AS ad_id
    FROM placed JOIN ad_clicks USING (user_id) WHERE event_time BETWEEN ts - INTERVAL 24 HOUR AND ts
    GROUP BY order_no, user_id
)
SELECT ad_id, click_count, count(user_id) AS order_count, count(DISTINCT user_id) AS ordering_users
FROM (SELECT ad_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL) LEFT JOIN credited USING (ad_id)
GROUP BY ALL

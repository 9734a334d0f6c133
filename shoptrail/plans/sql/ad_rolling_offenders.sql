WITH loads AS (
    SELECT user_id, ad_id, event_time, count(*) OVER (PARTITION BY user_id, ad_id, click_date) AS in_day,
        count(*) OVER (PARTITION BY user_id, ad_id ORDER BY event_ms
                       RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW) AS in_24h
    FROM ad_clicks
)
SELECT user_id, ad_id, max(in_24h) AS peak_24h, min(event_time) FILTER (in_24h >= 100) AS first_reached,
    max(in_day) AS peak_day
FROM loads GROUP BY ALL HAVING peak_24h >= 100

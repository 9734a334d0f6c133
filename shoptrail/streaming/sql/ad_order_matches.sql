SELECT record_id, ad_id, event_time, placed.user_id, ts AS order_time, epoch_ms(ts) - event_ms AS delay_ms
FROM ad_clicks
JOIN (SELECT DISTINCT user_id, ts FROM actions WHERE kind = 'order') placed
    ON ad_clicks.user_id = placed.user_id::VARCHAR AND ts BETWEEN event_time AND event_time + INTERVAL 30 MINUTE

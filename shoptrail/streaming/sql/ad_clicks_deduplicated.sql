SELECT event_time, area, city, user_id, ad_id, min(record_id) AS record_id FROM ad_clicks GROUP BY ALL

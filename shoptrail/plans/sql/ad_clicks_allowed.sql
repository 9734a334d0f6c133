SELECT record_id, event_time, area, city, user_id, ad_id FROM ad_clicks ANTI JOIN ad_blacklist USING (user_id)

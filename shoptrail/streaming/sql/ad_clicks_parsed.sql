SELECT * EXCLUDE (event_ms) FROM ad_clicks

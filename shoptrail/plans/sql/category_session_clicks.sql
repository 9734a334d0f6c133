SELECT category_id, session_id, click_count FROM period_session_clicks

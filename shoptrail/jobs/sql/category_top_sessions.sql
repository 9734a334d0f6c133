SELECT * FROM period_session_clicks WHERE rank <= 10

SELECT ts AS action_ts, user_id, session_id, kind, category_id FROM category_rows

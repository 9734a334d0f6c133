SELECT session_id, min(user_id) AS user_id, min(ts) AS start_time, max(ts) AS end_time,
    date_diff('second', min(ts), max(ts)) AS duration_s, count(*) AS action_count,
    count(DISTINCT page_id) AS page_count,
    arg_min(page_id, position) AS entry_page, arg_max(page_id, position) AS exit_page,
    count(*) FILTER (kind = 'search') AS search_count, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM session_rows GROUP BY session_id

SELECT name AS check_name, value AS failed_rows, total_rows FROM (
    UNPIVOT (
        SELECT count(*) AS total_rows,
            count(*) FILTER (session_id IS NULL) AS null_session,
            count(*) FILTER (ts IS NULL) AS bad_time,
            count(*) FILTER (ts IS NOT NULL AND action_date IS DISTINCT FROM left(action_time, 10)) AS date_mismatch,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated_row,
            count(*) FILTER (list_count([nullif(click_category_id, -1)::VARCHAR, order_category_ids,
                                         pay_category_ids, search_keyword]) > 1) AS mixed_kinds,
            count(*) FILTER (list_bool_or([
                NOT regexp_full_match(ids, '[0-9]+(,[0-9]+)*')
                FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]])) AS bad_list,
            count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
            count(*) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
            count(*) FILTER (click_product_id <> -1
                             AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product
        FROM actions)
    ON * EXCLUDE (total_rows))

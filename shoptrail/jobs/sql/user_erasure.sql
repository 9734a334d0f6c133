WITH named AS (
    SELECT 'user_info' AS table_name, user_id::VARCHAR AS named FROM user_info
    UNION ALL SELECT 'user_visit_action', user_id::VARCHAR FROM user_visit_action
    UNION ALL SELECT 'ad_click_log', ([part FOR part IN string_split(line, ' ') IF part <> ''])[4] FROM ad_click_log
    UNION ALL SELECT 'ad_user_counters', array_to_string(string_split(counter_field, '_')[2:-2], '_')
    FROM ad_user_counters
    UNION ALL SELECT 'ad_blacklist', user_id FROM ad_blacklist
), marked AS (
    SELECT table_name, 1 AS present, erased FROM named
    LEFT JOIN (SELECT user_id::VARCHAR AS erased FROM user_info WHERE age BETWEEN 1 AND 13) ON erased = named.named
)
SELECT table_name, count(present) AS rows_before, count(erased) AS rows_erased,
    count(present) - count(erased) AS rows_after, count(DISTINCT erased) AS users_found
FROM unnest(['user_info', 'user_visit_action', 'ad_click_log', 'ad_user_counters', 'ad_blacklist']) AS t(table_name)
LEFT JOIN marked USING (table_name) GROUP BY table_name

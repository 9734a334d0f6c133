SELECT 'category_top10' AS report, count(*) AS row_count, coalesce(sum(click_count), 0)::BIGINT AS total
FROM period_categories WHERE rank <= 10
UNION ALL SELECT 'category_top_sessions', count(*), coalesce(sum(click_count), 0)::BIGINT
FROM period_session_clicks WHERE rank <= 10
UNION ALL SELECT 'page_conversion', count(*), coalesce(sum(hop_count), 0)::BIGINT FROM period_conversion
UNION ALL SELECT 'page_avg_dwell', count(*), coalesce(sum(avg_dwell_ms), 0)::BIGINT FROM period_dwell

SELECT 'blacklist' AS store_key, user_id AS store_field, NULL::VARCHAR AS store_value FROM ad_blacklist
UNION ALL SELECT 'date:user:ad:clickcount', concat_ws('_', click_date, user_id, ad_id), count(*)::VARCHAR
FROM ad_clicks GROUP BY 2
UNION ALL SELECT 'date:area:city:ads', concat_ws('_', click_date, area, city, ad_id), count(*)::VARCHAR
FROM ad_clicks GROUP BY 2

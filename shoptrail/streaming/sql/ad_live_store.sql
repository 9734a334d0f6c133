SELECT 'blacklist' AS store_key, user_id AS store_field, NULL::VARCHAR AS store_value
FROM (SELECT user_id FROM ad_blacklist UNION SELECT user_id FROM new_bans)
UNION ALL SELECT 'date:user:ad:clickcount', counter_field, sum(stored_count)::VARCHAR
FROM (SELECT counter_field, stored_count FROM ad_user_counters
      UNION ALL SELECT concat_ws('_', click_date, user_id, ad_id), 1 FROM accepted_clicks) GROUP BY 2
UNION ALL SELECT 'date:area:city:ads', counter_field, sum(stored_count)::VARCHAR
FROM (SELECT counter_field, stored_count FROM ad_geo_counters
      UNION ALL SELECT concat_ws('_', click_date, area, city, ad_id), 1 FROM ad_clicks) GROUP BY 2

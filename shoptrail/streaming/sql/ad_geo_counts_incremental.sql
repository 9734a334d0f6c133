SELECT counter_field, sum(stored_count)::BIGINT AS click_count
FROM (SELECT counter_field, stored_count FROM ad_geo_counters
      UNION ALL SELECT concat_ws('_', click_date, area, city, ad_id), 1 FROM ad_clicks)
GROUP BY ALL

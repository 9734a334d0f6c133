SELECT 'top3_ads_per_day:' || click_date AS store_key, area,
    '{' || string_agg(to_json(ad_id) || ':' || click_count, ',' ORDER BY rank) || '}' AS ads_json
FROM area_ranking WHERE rank <= 3 GROUP BY click_date, area

SELECT click_date, ad_id, coalesce(gender, 'unknown') AS gender, coalesce(age_band, -1)::INT AS age_band,
    count(*) AS click_count
FROM ad_clicks LEFT JOIN demographics ON ad_clicks.user_id = demographics.user_id::VARCHAR GROUP BY 1, 2, 3, 4

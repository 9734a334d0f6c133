SELECT click_date, area, city, ad_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL

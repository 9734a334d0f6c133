SELECT click_date, area, ad_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL

SELECT click_date, user_id, ad_id, count(*) AS accepted_clicks, min(opening) + count(*) AS click_count
FROM accepted_clicks GROUP BY ALL

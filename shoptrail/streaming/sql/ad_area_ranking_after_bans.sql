SELECT click_date, area, ad_id, count(*) AS click_count,
    row_number() OVER (PARTITION BY click_date, area ORDER BY count(*) DESC, ad_id)::INT AS rank
FROM accepted_clicks GROUP BY click_date, area, ad_id QUALIFY rank <= 3

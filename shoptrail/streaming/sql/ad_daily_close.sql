SELECT click_date, ad_id,
    count(*) FILTER (received_at < click_date + INTERVAL 25 HOUR) AS on_time_clicks,
    count(*) FILTER (received_at >= click_date + INTERVAL 25 HOUR) AS late_clicks,
    (SELECT max(received_at) FROM ad_records) >= click_date + INTERVAL 25 HOUR AS closed
FROM ad_clicks GROUP BY click_date, ad_id

SELECT ad_id, date_trunc('minute', event_time) AS minute_start, count(*) AS click_count
FROM ad_clicks
WHERE date_diff('minute', minute_start, (SELECT date_trunc('minute', max(received_at)) FROM ad_records))
    BETWEEN 0 AND 59
GROUP BY ALL

SELECT make_timestamp(event_ms // 10000 * 10000000) AS bucket_start, strftime(bucket_start, '%M:%S') AS label,
    count(*) AS click_count
FROM ad_clicks GROUP BY bucket_start

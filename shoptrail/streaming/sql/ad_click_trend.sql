WITH placed AS (
    SELECT event_ms // 10000 AS bucket, bucket + unnest(range(1, 7)) AS closing FROM ad_clicks
)
SELECT make_timestamp(closing * 10000000) AS window_end, make_timestamp(bucket * 10000000) AS bucket_start,
    strftime(bucket_start, '%M:%S') AS label, count(*) AS click_count,
    row_number() OVER (PARTITION BY closing ORDER BY bucket DESC)::INT AS rank
FROM placed GROUP BY closing, bucket

WITH per_minute AS (
    SELECT ad_id, date_trunc('minute', event_time) AS minute_start, count(*) AS click_count,
        count(DISTINCT user_id) AS user_count
    FROM ad_clicks GROUP BY ALL
)
SELECT ad_id, minute_start, click_count,
    coalesce(sum(click_count) OVER past_hour, 0)::BIGINT AS previous_hour_clicks, user_count
FROM per_minute
WINDOW past_hour AS (PARTITION BY ad_id ORDER BY minute_start
                     RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY click_count >= 10 AND click_count * 12 >= previous_hour_clicks

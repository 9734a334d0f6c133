WITH classified AS (
    SELECT click_date, ad_id,
        CASE WHEN user_id IN (SELECT user_id FROM ad_blacklist) THEN 'listed'
             WHEN user_id IN (SELECT user_id FROM user_ad_counts WHERE click_count >= 100) THEN 'offender'
             ELSE 'clean' END AS standing
    FROM ad_clicks
)
SELECT click_date, ad_id, count(*) AS click_count, count(*) FILTER (standing = 'listed') AS listed_clicks,
    count(*) FILTER (standing = 'offender') AS offender_clicks, count(*) FILTER (standing = 'clean') AS clean_clicks
FROM classified GROUP BY ALL

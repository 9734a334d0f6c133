SELECT user_id, listed IS NOT NULL AS already_listed, coalesce(peak, 0) AS peak_count
FROM (SELECT user_id, true AS listed FROM ad_blacklist)
FULL JOIN (SELECT user_id, max(click_count) AS peak FROM user_ad_counts GROUP BY ALL) USING (user_id)
WHERE listed OR peak > 100

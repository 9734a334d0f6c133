WITH totals AS (
    SELECT click_date, ad_id, ['city', 'area', NULL, 'all'][grouping(area, city) + 1] AS level, area, city,
        count(*) AS click_count, count(DISTINCT user_id) AS user_count
    FROM ad_clicks GROUP BY click_date, ad_id, ROLLUP (area, city)
)
SELECT child.*, child.click_count / parent.click_count * 100 AS share_pct
FROM totals child
LEFT JOIN totals parent ON parent.click_date = child.click_date AND parent.ad_id = child.ad_id
    AND parent.level = CASE child.level WHEN 'city' THEN 'area' WHEN 'area' THEN 'all' END
    AND parent.area IS NOT DISTINCT FROM CASE child.level WHEN 'city' THEN child.area END

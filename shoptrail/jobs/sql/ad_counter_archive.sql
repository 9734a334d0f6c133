WITH fields AS (
    SELECT *, regexp_extract(counter_field, '(?s)^(\d{4}-\d\d-\d\d)_(.+)_([^_]+)$', ['day', 'middle', 'ad']) AS parts,
        CASE WHEN parts['day'] >= '0001' THEN try_cast(parts['day'] AS DATE) END AS click_date
    FROM (SELECT 'date:user:ad:clickcount' AS store_key, true AS by_user, * FROM ad_user_counters
          UNION ALL BY NAME SELECT 'date:area:city:ads' AS store_key, false AS by_user, * FROM ad_geo_counters)
), places AS (
    SELECT area || '_' || city_name AS place, min(area) AS area, min(city_name) AS city
    FROM (SELECT DISTINCT area, city_name FROM city_info) GROUP BY 1 HAVING count(*) = 1
)
SELECT store_key, counter_field AS store_field, stored_count AS click_count, click_date,
    CASE WHEN by_user AND click_date IS NOT NULL THEN parts.middle END AS user_id, area, city,
    CASE WHEN click_date IS NOT NULL THEN parts.ad END AS ad_id,
    CASE WHEN click_date IS NULL THEN 'quarantine' WHEN click_date < DATE '2024-01-21' THEN 'archive'
         ELSE 'store' END AS kept_in
FROM fields LEFT JOIN places ON place = CASE WHEN NOT by_user AND click_date IS NOT NULL THEN parts.middle END

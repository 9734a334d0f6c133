WITH audiences AS (
    SELECT ad_id, user_id, count(*) OVER (PARTITION BY ad_id) AS users FROM ad_clicks GROUP BY ad_id, user_id
)
SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, count(*) AS shared_users, a.users AS users_a, b.users AS users_b,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.ad_id < b.ad_id
GROUP BY a.ad_id, b.ad_id, a.users, b.users

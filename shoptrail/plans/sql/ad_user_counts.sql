SELECT * FROM user_ad_counts

SELECT user_id, NULL::TIMESTAMP AS banned_batch FROM ad_blacklist
UNION ALL SELECT user_id, make_timestamp(ban_slot * 5000000) FROM new_bans

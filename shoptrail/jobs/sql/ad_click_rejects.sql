SELECT record_id, received_at, line, reason FROM ad_records WHERE reason IS NOT NULL

SELECT make_timestamp(epoch_us(received_at) // 5000000 * 5000000) AS batch_start,
    count(*) - count(reason) AS click_count, count(reason) AS reject_count,
    max(CASE WHEN reason IS NULL THEN epoch_us(received_at) // 1000 - fields[1]::BIGINT END) AS max_delay_ms,
    coalesce((list(array_to_string(fields[1:5], ' ') ORDER BY received_at, record_id)
              FILTER (WHERE reason IS NULL))[1:10], []) AS preview
FROM ad_records GROUP BY 1

WITH split_fields AS (
    SELECT string_split(counter_field, '_') AS parts, try_strptime(parts[1], '%Y-%m-%d')::DATE AS click_date,
        array_to_string(parts[2:-2], '_') AS user_id, parts[-1] AS ad_id, stored_count AS opening
    FROM ad_user_counters
), readable AS (
    SELECT * FROM split_fields WHERE click_date::VARCHAR = parts[1] AND user_id <> '' AND ad_id <> ''
)
SELECT click_date, user_id, ad_id, coalesce(opening, 0) AS stored_count, coalesce(logged.click_count, 0) AS log_count,
    stored_count + log_count AS click_count
FROM readable FULL JOIN user_ad_counts logged USING (click_date, user_id, ad_id)

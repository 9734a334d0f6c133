WITH actions AS (
    -- The raw log, plus its valid time and its kind.
    SELECT *,
        CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                  AND action_time >= '0001'
             THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN click_category_id <> -1 THEN 'click'
             WHEN order_category_ids IS NOT NULL THEN 'order'
             WHEN pay_category_ids IS NOT NULL THEN 'pay'
             WHEN search_keyword IS NOT NULL THEN 'search'
             ELSE 'other' END AS kind,
        coalesce(ts >= TIMESTAMP '2024-01-05' AND ts < TIMESTAMP '2024-01-25', false) AS in_period
    FROM user_visit_action
), typed_actions AS (
    SELECT ts::DATE AS action_day, user_id, session_id, page_id, ts AS action_ts, kind, search_keyword,
        nullif(click_category_id, -1) AS click_category_id,
        nullif(click_product_id, -1) AS click_product_id,
        [id FOR id IN string_split(order_category_ids, ',') IF id <> ''] AS order_category_ids,
        [id FOR id IN string_split(order_product_ids, ',') IF id <> ''] AS order_product_ids,
        [id FOR id IN string_split(pay_category_ids, ',') IF id <> ''] AS pay_category_ids,
        [id FOR id IN string_split(pay_product_ids, ',') IF id <> ''] AS pay_product_ids,
        city_id, in_period
    FROM actions
), category_rows AS (
    SELECT * FROM (
        SELECT *, unnest(string_split(CASE kind WHEN 'click' THEN click_category_id::VARCHAR
                                                WHEN 'order' THEN order_category_ids
                                                WHEN 'pay' THEN pay_category_ids END, ',')) AS category_id,
            (kind = 'click')::INT AS clicks, (kind = 'order')::INT AS ordered, (kind = 'pay')::INT AS paid
        FROM actions)
    WHERE category_id <> ''
), period_categories AS (
    SELECT category_id, sum(clicks)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
        sum(paid)::BIGINT AS pay_count,
        row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
    FROM category_rows WHERE in_period GROUP BY category_id
), period_session_clicks AS (
    SELECT category_id, session_id, count(*) AS click_count,
        row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT AS rank
    FROM category_rows
    WHERE in_period AND kind = 'click' AND session_id IS NOT NULL
        AND category_id IN (SELECT category_id FROM period_categories WHERE rank <= 10)
    GROUP BY category_id, session_id
), session_rows AS MATERIALIZED (
    SELECT *, row_number() OVER trail AS position, lead(page_id) OVER trail AS next_page,
        epoch_ms(lead(ts) OVER trail) - epoch_ms(ts) AS dwell_ms
    FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW trail AS (PARTITION BY session_id ORDER BY ts, page_id)
), period_hops AS (
    SELECT page_id AS from_page, lead(page_id) OVER trail AS to_page,
        epoch_ms(lead(ts) OVER trail) - epoch_ms(ts) AS dwell_ms
    FROM actions WHERE session_id IS NOT NULL AND in_period
    WINDOW trail AS (PARTITION BY session_id ORDER BY ts, page_id)
    QUALIFY to_page IS NOT NULL
), period_views AS (
    SELECT page_id AS from_page, count(*) AS from_views FROM actions WHERE in_period GROUP BY page_id
), period_conversion AS (
    SELECT from_page, to_page, count(*) AS hop_count, from_views, count(*) / from_views * 100 AS rate_pct
    FROM period_hops JOIN period_views USING (from_page)
    WHERE from_page BETWEEN 1 AND 6 AND to_page::HUGEINT - 1 = from_page GROUP BY from_page, to_page, from_views
), period_dwell AS (
    SELECT from_page AS page_id, count(*) AS dwell_count, (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
    FROM period_hops GROUP BY from_page
), runnable_tasks AS MATERIALIZED (
    SELECT task_id,
        CASE WHEN trim(doc ->> '$.startDate', ' ') <> '' THEN doc ->> '$.startDate' END AS low,
        CASE WHEN trim(doc ->> '$.endDate', ' ') <> '' THEN doc ->> '$.endDate' END AS high,
        CASE WHEN json_type(doc, '$.targetPageFlow') = 'VARCHAR' THEN doc ->> '$.targetPageFlow' END AS flow
    FROM (SELECT task_id, CASE WHEN json_valid(params) THEN params END AS doc FROM analysis_tasks)
    WHERE json_type(doc) = 'OBJECT' AND list_bool_and([
        bound IS NULL OR coalesce(bound >= '0001' AND bound IN (
            strftime(try_strptime(bound, '%Y-%m-%d'), '%Y-%m-%d'),
            strftime(try_strptime(bound, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')), false)
        FOR bound IN [low, high]])
), searches AS (
    SELECT * FROM (
        SELECT *, trim(regexp_replace(lower(search_keyword), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS keyword
        FROM actions WHERE kind = 'search' AND ts IS NOT NULL)
    WHERE keyword <> ''
), demographics AS (
    SELECT user_id, nullif(lower(gender), '') AS gender,
        CASE WHEN age BETWEEN 10 AND 99 THEN age // 10 * 10 END AS age_band
    FROM user_info
), ad_records AS (
    SELECT record_id, make_timestamp(epoch_us(received_at)) AS received_at, line,
        string_split(line, ' ') AS fields,
        CASE WHEN line IS NULL OR line = '' THEN 'no_line'
             WHEN len(fields) < 5 THEN 'too_few_fields'
             WHEN list_contains(fields[1:5], '') THEN 'empty_field'
             WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_time' END AS reason
    FROM ad_click_log
), ad_clicks AS MATERIALIZED (
    SELECT record_id, received_at, CASE WHEN reason IS NULL THEN fields[1]::BIGINT END AS event_ms,
        make_timestamp(event_ms * 1000) AS event_time, event_time::DATE AS click_date,
        fields[2] AS area, fields[3] AS city, fields[4] AS user_id, fields[5] AS ad_id
    FROM ad_records WHERE reason IS NULL
), user_ad_counts AS (
    SELECT click_date, user_id, ad_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL
), area_ranking AS (
    SELECT click_date, area, ad_id, count(*) AS click_count,
        row_number() OVER (PARTITION BY click_date, area ORDER BY count(*) DESC, ad_id)::INT AS rank
    FROM ad_clicks GROUP BY click_date, area, ad_id
), counted_clicks AS (
    -- Clicks of users not listed at the start, with what their counter would read after their 5-second slot.
    SELECT ad_clicks.*, epoch_us(received_at) // 5000000 AS slot, coalesce(stored_count, 0) AS opening,
        opening + count(*) OVER (PARTITION BY click_date, user_id, ad_id ORDER BY slot) AS counter
    FROM ad_clicks LEFT JOIN ad_user_counters ON counter_field = concat_ws('_', click_date, user_id, ad_id)
    WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
), new_bans AS (
    SELECT user_id, min(slot) AS ban_slot FROM counted_clicks WHERE counter >= 100 GROUP BY user_id
), accepted_clicks AS (
    SELECT * FROM counted_clicks LEFT JOIN new_bans USING (user_id) WHERE ban_slot IS NULL OR slot <= ban_slot
)

SELECT ts::DATE AS action_day, category_id, sum(clicks)::BIGINT AS click_count,
    sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count
FROM category_rows WHERE ts IS NOT NULL GROUP BY ALL

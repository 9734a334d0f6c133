SELECT date_trunc('hour', ts) AS hour_start, category_id, sum(clicks)::BIGINT AS click_count,
    sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count,
    row_number() OVER (PARTITION BY hour_start
                       ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
FROM category_rows WHERE ts IS NOT NULL GROUP BY hour_start, category_id QUALIFY rank <= 10

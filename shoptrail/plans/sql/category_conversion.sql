SELECT category_id, sum(clicks)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
    sum(paid)::BIGINT AS pay_count, count(DISTINCT user_id) FILTER (kind = 'pay') AS paying_users,
    order_count / nullif(click_count, 0) * 100 AS order_rate_pct,
    pay_count / nullif(order_count, 0) * 100 AS pay_rate_pct
FROM category_rows GROUP BY category_id

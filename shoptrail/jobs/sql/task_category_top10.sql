SELECT task_id, category_id, sum(clicks)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
    sum(paid)::BIGINT AS pay_count,
    row_number() OVER (PARTITION BY task_id
                       ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
FROM runnable_tasks
JOIN category_rows ON (low IS NULL OR ts IS NOT NULL AND action_time >= low)
    AND (high IS NULL OR ts IS NOT NULL AND action_time <= high)
GROUP BY task_id, category_id QUALIFY rank <= 10

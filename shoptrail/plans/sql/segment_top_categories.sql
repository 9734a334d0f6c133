WITH counts AS (
    SELECT coalesce(gender, 'unknown') AS gender, coalesce(age_band, -1)::INT AS age_band, category_id,
        sum(clicks)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count
    FROM category_rows LEFT JOIN demographics USING (user_id) GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY gender, age_band
                             ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
FROM counts QUALIFY rank <= 10

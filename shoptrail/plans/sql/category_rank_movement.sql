WITH daily AS (
    SELECT ts::DATE AS click_day, category_id, count(*) AS n
    FROM category_rows WHERE kind = 'click' AND ts IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT action_day, category_id,
        row_number() OVER (PARTITION BY action_day ORDER BY sum(n) DESC, category_id)::INT AS rank,
        sum(n)::BIGINT AS clicks_7d, coalesce(sum(n) FILTER (click_day = action_day), 0)::BIGINT AS day_clicks
    FROM (SELECT DISTINCT click_day AS action_day FROM daily)
    JOIN daily ON click_day BETWEEN action_day - 6 AND action_day
    GROUP BY action_day, category_id
)
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.action_day = today.action_day - 1 AND yesterday.category_id = today.category_id
WHERE today.rank <= 10

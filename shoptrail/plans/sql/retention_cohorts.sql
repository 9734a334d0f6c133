WITH active AS (
    SELECT DISTINCT user_id, ts::DATE AS active_day, min(ts::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM actions WHERE ts IS NOT NULL
), cohorts AS (
    SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY ALL
)
SELECT cohort_date, (active_day - cohort_date)::INT AS day_offset, count(*) AS active_users, cohort_users,
    count(*) / cohort_users * 100 AS retention_pct
FROM active JOIN cohorts USING (cohort_date) GROUP BY cohort_date, day_offset, cohort_users

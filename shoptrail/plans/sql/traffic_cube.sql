SELECT action_day, area, kind, count(*) AS action_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count
FROM (SELECT ts::DATE AS action_day, coalesce(area, 'unknown') AS area, kind, user_id, session_id
      FROM actions LEFT JOIN city_info USING (city_id) WHERE ts IS NOT NULL)
GROUP BY CUBE (action_day, area, kind) HAVING count(*) > 0

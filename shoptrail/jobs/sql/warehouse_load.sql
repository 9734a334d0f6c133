WITH filled AS (
    SELECT 'user_visit_action' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM user_visit_action) ON * EXCLUDE (row_count))
    UNION ALL SELECT 'user_info', * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM user_info) ON * EXCLUDE (row_count))
    UNION ALL SELECT 'product_info', * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM product_info) ON * EXCLUDE (row_count))
    UNION ALL SELECT 'city_info', * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM city_info) ON * EXCLUDE (row_count))
)
SELECT table_name, name AS column_name,
    CASE WHEN name = 'age' THEN 'int' WHEN name <> 'session_id' AND ends_with(name, '_id') THEN 'bigint'
         ELSE 'string' END AS data_type,
    row_count, row_count - value AS null_count
FROM filled

WITH touches AS (
    SELECT kind, user_id, unnest(string_split(CASE kind WHEN 'click' THEN nullif(click_product_id, -1)::VARCHAR
                                                        WHEN 'order' THEN order_product_ids
                                                        WHEN 'pay' THEN pay_product_ids END, ',')) AS product_id
    FROM actions
)
SELECT product_id, listed IS NOT NULL AS in_catalog, extend_info,
    count(*) FILTER (kind = 'click') AS click_count, count(DISTINCT user_id) FILTER (kind = 'click') AS click_users,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM touches
FULL JOIN (SELECT product_id::VARCHAR AS product_id, true AS listed, extend_info FROM product_info) USING (product_id)
WHERE product_id <> '' GROUP BY ALL

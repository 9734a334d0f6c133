WITH sets AS (
    SELECT session_id, click_product_id, count(*) OVER (PARTITION BY session_id) AS size
    FROM actions WHERE session_id IS NOT NULL AND click_product_id <> -1
    GROUP BY session_id, click_product_id QUALIFY size >= 5
)
SELECT a.session_id AS session_a, b.session_id AS session_b, count(*) AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.click_product_id = b.click_product_id AND a.session_id < b.session_id
GROUP BY a.session_id, b.session_id, a.size, b.size HAVING count(*) * 10 >= (a.size + b.size - count(*)) * 7

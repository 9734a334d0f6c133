WITH per_city AS (
    SELECT coalesce(area, 'unknown') AS area, click_product_id AS product_id, city_id, count(*) AS n
    FROM actions LEFT JOIN city_info USING (city_id) WHERE click_product_id <> -1 GROUP BY 1, 2, 3
), ranked AS (
    SELECT area, product_id, sum(n)::BIGINT AS click_count,
        row_number() OVER (PARTITION BY area ORDER BY sum(n) DESC, product_id)::INT AS rank,
        first(city_id ORDER BY n DESC, city_id) AS top_city_id, max(n) / click_count * 100 AS top_city_pct
    FROM per_city GROUP BY area, product_id
)
SELECT area, product_id, click_count, rank, product_name, extend_info, top_city_id, top_city_pct
FROM ranked LEFT JOIN product_info USING (product_id) WHERE rank <= 3

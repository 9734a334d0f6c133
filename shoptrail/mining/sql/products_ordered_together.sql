WITH members AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT basket, unnest(string_split(order_product_ids, ',')) AS product
        FROM (SELECT row_number() OVER () AS basket, order_product_ids FROM actions WHERE kind = 'order'))
    WHERE product <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM members
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets HAVING count(*) >= 3

SELECT session_id, ts AS order_time, order_product_ids, min(user_id) AS user_id
FROM session_rows placed
WHERE kind = 'order' AND order_product_ids IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM session_rows payment
    WHERE payment.kind = 'pay' AND payment.session_id = placed.session_id
        AND payment.pay_product_ids = placed.order_product_ids
        AND payment.ts BETWEEN placed.ts AND placed.ts + INTERVAL 1800 SECOND)
GROUP BY ALL

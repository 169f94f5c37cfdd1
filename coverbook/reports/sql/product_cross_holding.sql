WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holders
    FROM (
        SELECT DISTINCT user_id, product_group_key AS product
        FROM contract_days
        WHERE calendar_date = DATE '2025-12-31' AND product_group_key IS NOT NULL
    )
)
SELECT a.product AS product_a, b.product AS product_b, a.holders AS holders_a, count(*) AS holders_both,
       count(*) / a.holders AS attach_rate,
       attach_rate / (b.holders / (SELECT count(DISTINCT user_id) FROM held)) AS lift
FROM held AS a
JOIN held AS b ON a.user_id = b.user_id AND a.product <> b.product
GROUP BY a.product, b.product, a.holders, b.holders

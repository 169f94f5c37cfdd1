WITH RECURSIVE terms AS (
    SELECT user_id, product_group, started_at::DATE AS start_date,
           CASE WHEN NOT bool_or(is_active) THEN greatest(max(churned_at::DATE), start_date) END AS end_date
    FROM stg_contracts
    GROUP BY user_id, product_group, start_date
), linked AS (
    SELECT t.user_id, t.product_group, t.start_date,
           first(p.start_date ORDER BY p.end_date DESC, p.start_date DESC) AS previous_start_date
    FROM terms AS t
    LEFT JOIN terms AS p
        ON p.user_id = t.user_id AND p.product_group IS NOT DISTINCT FROM t.product_group
        AND p.start_date < t.start_date AND p.end_date BETWEEN t.start_date - 30 AND t.start_date
    GROUP BY ALL
), chains AS (
    SELECT *, start_date AS chain_start_date, 0::BIGINT AS renewal_number FROM linked WHERE previous_start_date IS NULL
    UNION ALL
    SELECT l.*, chain_start_date, renewal_number + 1
    FROM chains AS c
    JOIN linked AS l
        ON l.user_id = c.user_id AND l.product_group IS NOT DISTINCT FROM c.product_group
        AND l.previous_start_date = c.start_date
)
SELECT * FROM chains

SELECT user_id, product_group_key AS product_group, min(calendar_date) AS span_start, max(calendar_date) AS span_end,
       count(DISTINCT calendar_date) AS covered_days, count(DISTINCT contract) AS contracts,
       span_start - lag(span_end) OVER (PARTITION BY user_id, product_group_key ORDER BY span_start) - 1 AS gap_days
FROM (
    SELECT *,
           calendar_date - (dense_rank() OVER (PARTITION BY user_id, product_group_key ORDER BY calendar_date))::INTEGER
               AS island
    FROM contract_days
)
GROUP BY user_id, product_group_key, island

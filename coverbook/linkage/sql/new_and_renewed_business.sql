SELECT c.product_group, strftime(started_at, '%Y-%m') AS month,
       count(*) FILTER (renewal_number = 0) AS new_contracts, count(*) FILTER (renewal_number > 0) AS renewed_contracts,
       sum(if(renewal_number = 0, premium, 0)) AS new_premium,
       sum(if(renewal_number > 0, premium, 0)) AS renewed_premium
FROM stg_contracts AS c
JOIN contract_renewal_chains AS t
    ON t.user_id = c.user_id AND t.product_group IS NOT DISTINCT FROM c.product_group AND start_date = started_at::DATE
GROUP BY ALL

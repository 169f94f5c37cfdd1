SELECT product_group, month,
       count(*) FILTER (entered < month AND gone >= month) AS opening_contracts,
       count(*) FILTER (entered = month) AS new_contracts,
       count(*) FILTER (gone = month) AS churned_contracts,
       count(*) FILTER (entered <= month AND gone > month) AS closing_contracts,
       sum(if(entered < month AND gone >= month, premium, 0)) AS opening_premium,
       sum(if(entered = month, premium, 0)) AS new_premium,
       sum(if(gone = month, premium, 0)) AS churned_premium,
       sum(if(entered <= month AND gone > month, premium, 0)) AS closing_premium
FROM (
    SELECT product_group, premium, strftime(started_at, '%Y-%m') AS entered,
           if(is_active, 'never', strftime(greatest(started_at, churned_at), '%Y-%m')) AS gone,
           strftime(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM stg_contracts
)
GROUP BY product_group, month

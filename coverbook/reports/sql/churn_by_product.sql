SELECT product_group, count(*) AS contracts, sum(premium) AS monthly_premium, avg(premium) AS premium_per_contract,
       count(churned_at) AS churned, count(churned_at) / count(*) AS churn_rate
FROM stg_contracts
GROUP BY product_group

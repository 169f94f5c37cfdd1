SELECT count(*) AS contracts, count(*) FILTER (is_active) AS active, count(churned_at) AS churned,
       avg((NOT is_active)::INTEGER) AS churn_rate, ifnull(sum(premium), 0) AS total_monthly_premium,
       ifnull(sum(premium) FILTER (is_active), 0) AS active_monthly_premium, avg(premium) AS avg_monthly_premium,
       min(premium) AS min_monthly_premium, max(premium) AS max_monthly_premium
FROM stg_contracts

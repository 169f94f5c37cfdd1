SELECT product_group, count(*) AS contracts, count(*) FILTER (is_active) AS active, count(churned_at) AS churned,
       ifnull(sum(premium) FILTER (is_active), 0) AS active_monthly_premium
FROM contract_changes_merge
GROUP BY ALL

SELECT product_category, count(DISTINCT user_id) AS active_customers, count(*) AS active_contracts,
       sum(daily_premium) AS total_daily_premium, sum(acquired_premium) AS total_acquired_premium
FROM described_contract_days
GROUP BY ALL

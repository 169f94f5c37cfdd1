SELECT product_group_name, count(DISTINCT user_id) AS active_customers, count(*) AS active_contracts,
       sum(daily_premium) AS total_daily_premium, sum(acquired_premium) AS total_acquired_premium
FROM described_contract_days
WHERE calendar_date BETWEEN DATE '2025-02-10' AND DATE '2025-08-20'
GROUP BY ALL

SELECT user_id, min(calendar_date) AS first_day, max(calendar_date) AS last_day,
       count(DISTINCT calendar_date) AS active_days, count(DISTINCT contract) AS contracts,
       count(DISTINCT product_group_key) AS product_groups, sum(daily_premium) AS earned_premium,
       sum(acquired_premium) AS acquired_premium,
       sum(if(calendar_date = DATE '2025-12-31', monthly_premium, 0)) AS premium_in_force
FROM contract_days
WHERE calendar_date <= DATE '2025-12-31'
GROUP BY user_id

SELECT year_month, week_number, is_weekend, sum(gross_premium_amount) AS total_gross_premium,
       nullif(count(transaction_id), 0) AS transaction_count, nullif(count(DISTINCT user_id), 0) AS active_customers,
       sum(daily_premium) AS total_daily_premium
FROM (SELECT * FROM described_transactions UNION ALL BY NAME SELECT * FROM described_contract_days)
GROUP BY ALL

SELECT grain, date_trunc(grain, calendar_date)::DATE AS period_start,
       count(DISTINCT user_id) AS active_customers, count(*) AS active_contracts,
       sum(daily_premium) AS total_daily_premium, sum(acquired_premium) AS total_acquired_premium
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM contract_days)
GROUP BY ALL

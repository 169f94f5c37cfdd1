SELECT strftime(month_end, '%Y-%m') AS year_month, count(*) AS contract_months, sum(premium) AS monthly_premium,
       sum(prorated) AS prorated_premium, sum(prorated - premium) AS drift,
       max(abs(prorated - premium)) AS max_abs_drift
FROM (
    SELECT contract, monthly_premium AS premium, last_day(calendar_date) AS month_end,
           sum(daily_premium) AS prorated, count(*) AS covered
    FROM contract_days
    GROUP BY ALL
)
WHERE covered = day(month_end)
GROUP BY ALL

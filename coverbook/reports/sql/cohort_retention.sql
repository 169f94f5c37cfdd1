WITH covered AS (
    SELECT user_id, daily_premium, date_trunc('month', min(calendar_date) OVER (PARTITION BY user_id)) AS cohort,
           date_diff('month', cohort, calendar_date) AS month_offset
    FROM contract_days
    WHERE calendar_date <= DATE '2025-12-31'
), grid AS (
    SELECT *, unnest(range(date_diff('month', cohort, DATE '2026-01-01'))) AS month_offset
    FROM (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM covered GROUP BY cohort)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_offset, cohort_size,
       count(DISTINCT user_id) AS active_customers,
       active_customers / cohort_size AS retention, ifnull(sum(daily_premium), 0) AS earned_premium
FROM grid
LEFT JOIN covered USING (cohort, month_offset)
GROUP BY cohort, month_offset, cohort_size

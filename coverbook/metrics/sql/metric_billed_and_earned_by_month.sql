SELECT month_start, total_gross_premium, total_net_premium, total_daily_premium, active_customers,
       cumulative_first AS cumulative_acquired_premium
FROM (SELECT period_start AS month_start, * FROM metric_finance_time_grains WHERE grain = 'month')
FULL JOIN (SELECT period_start AS month_start, * FROM metric_customer_time_grains WHERE grain = 'month')
    USING (month_start)
FULL JOIN metric_cumulative_acquired_monthly USING (month_start)

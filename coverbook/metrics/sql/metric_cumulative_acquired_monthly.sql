SELECT date_trunc('month', date_day)::DATE AS month_start, arg_min(so_far, date_day) AS cumulative_first,
       arg_max(so_far, date_day) AS cumulative_last, avg(so_far) AS cumulative_average
FROM (SELECT date_day, sum(cumulative_acquired_premium) AS so_far FROM metric_cumulative_acquired_daily GROUP BY ALL)
GROUP BY ALL

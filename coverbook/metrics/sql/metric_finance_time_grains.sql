SELECT grain, date_trunc(grain, transaction_date)::DATE AS period_start,
       sum(gross_premium_amount) AS total_gross_premium, sum(net_premium_amount) AS total_net_premium,
       total_gross_premium - total_net_premium AS refund_impact, count(*) AS transaction_count
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM fact_transactions)
GROUP BY grain, period_start

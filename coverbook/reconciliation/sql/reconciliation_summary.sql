SELECT ifnull(match_status, 'Total') AS match_status, count(*) AS cells,
       ifnull(sum(gross), 0) AS finance_gross_premium, ifnull(sum(booked), 0) AS accounting_premium,
       ifnull(sum(abs(gross - booked)), 0) AS abs_gross_gap, ifnull(sum(abs(net - booked)), 0) AS abs_net_gap,
       sum(abs(gross - booked)) / nullif(sum(gross), 0) AS gap_share
FROM (
    SELECT match_status, ifnull(finance_gross_premium, 0) AS gross, ifnull(finance_net_premium, 0) AS net,
           ifnull(accounting_premium, 0) AS booked
    FROM finance_reconciliation_build
) AS r
GROUP BY ROLLUP (r.match_status)

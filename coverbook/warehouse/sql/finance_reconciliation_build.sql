SELECT party AS party_name, month, gross AS finance_gross_premium, net AS finance_net_premium,
       premium AS accounting_premium,
       ifnull(gross, 0) - ifnull(premium, 0) AS gross_vs_accounting_diff,
       ifnull(gross, 0) - ifnull(net, 0) AS refund_impact,
       CASE WHEN premium IS NULL THEN 'Accounting value is missing'
            WHEN gross IS NULL THEN 'Finance value is missing'
            ELSE if(gross = premium, 'Match', 'Difference') END AS match_status
FROM (
    SELECT lower(party_name) AS party, month, gross_premium_amount AS gross, net_premium_amount AS net
    FROM mart_monthly_premiums
)
FULL JOIN cleaned_closing USING (party, month)

WITH amounts(basis, party, month, amount) AS (
    SELECT 'gross', party, year_month, gross_premium_amount FROM int_premium_rules
    UNION ALL SELECT 'net', party, year_month, net_premium_amount FROM int_premium_rules
    UNION ALL SELECT 'berlin_months', charged_party, strftime(created_date_berlin, '%Y-%m'), abs(premium_amount)
    FROM stg_transactions WHERE status = 'processed'
    UNION ALL SELECT 'uncorrected_sign', charged_party, strftime(created_at, '%Y-%m'), premium_amount
    FROM stg_transactions WHERE status = 'processed'
    UNION ALL SELECT 'with_failed', charged_party, strftime(created_at, '%Y-%m'), abs(premium_amount)
    FROM stg_transactions WHERE status IN ('processed', 'failed')
    UNION ALL SELECT 'with_duplicates', charged_party, strftime(created_at, '%Y-%m'), abs(premium_amount)
    FROM cleaned_feed WHERE status = 'processed' AND transaction_id IS NOT NULL
), figures AS (
    SELECT basis, replace(party, '_', ' ') AS party, month, sum(amount) AS figure FROM amounts GROUP BY ALL
)
SELECT basis, count(premium) AS cells, count(*) FILTER (abs(ifnull(figure, 0) - premium) < 0.01) AS matches,
       ifnull(sum(abs(ifnull(figure, 0) - premium)), 0) AS total_abs_gap
FROM unnest(['gross', 'net', 'berlin_months', 'uncorrected_sign', 'with_failed', 'with_duplicates']) AS bases(basis)
LEFT JOIN cleaned_closing AS c ON c.party IS NOT NULL AND c.month IS NOT NULL
LEFT JOIN figures USING (basis, party, month)
GROUP BY basis

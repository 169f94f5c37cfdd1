SELECT transaction_id, rule, transaction_date, party_key, status_key, gross_premium_amount, net_premium_amount
FROM (
    SELECT 'gross_negative' AS rule, * FROM fact_transactions WHERE gross_premium_amount < 0
    UNION ALL
    SELECT 'net_exceeds_gross', * FROM fact_transactions WHERE net_premium_amount > gross_premium_amount
)

SELECT DISTINCT party_name, month, gross_vs_accounting_diff, transaction_id, status, premium_amount
FROM reconciliation_alerts
JOIN stg_transactions
    ON replace(charged_party, '_', ' ') = party_name
    AND strftime(created_at, '%Y-%m') = month
    AND abs(premium_amount) = abs(gross_vs_accounting_diff)
    AND (status = 'processed') = (higher_side = 'finance')

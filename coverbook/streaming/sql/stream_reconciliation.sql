SELECT party_name, month, finance_gross_premium, accounting_premium, gross_vs_accounting_diff, match_status
FROM finance_reconciliation_build
WHERE match_status <> 'Match'

SELECT party_name, month, finance_gross_premium, accounting_premium, gross_vs_accounting_diff,
       if(gross_vs_accounting_diff > 0, 'finance', 'accounting') AS higher_side,
       rank() OVER (PARTITION BY month ORDER BY abs(gross_vs_accounting_diff) DESC) AS gap_rank
FROM finance_reconciliation_build
WHERE match_status = 'Difference'

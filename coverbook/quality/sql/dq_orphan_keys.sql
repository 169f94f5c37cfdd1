SELECT relation, key_value, count(*) AS row_count
FROM (
    SELECT 'transaction_date' AS relation, transaction_date::TEXT AS key_value
    FROM fact_transactions ANTI JOIN dim_date ON calendar_date = transaction_date
    UNION ALL SELECT 'contract_day', calendar_date::TEXT FROM contract_days ANTI JOIN dim_date USING (calendar_date)
    UNION ALL SELECT 'closing_party', party FROM cleaned_closing ANTI JOIN dim_party ON party_key = party
    UNION ALL SELECT 'ledger_transaction', transaction_id::TEXT
    FROM ledger_lines ANTI JOIN premium_transactions USING (transaction_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL

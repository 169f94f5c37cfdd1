SELECT transaction_id, created_at, premium_amount, charged_party, status
FROM stg_transactions
WHERE status = 'processed' AND premium_amount < 0

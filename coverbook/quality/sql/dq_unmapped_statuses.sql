SELECT raw_status, count(*) AS transaction_count, count(DISTINCT charged_party) AS party_count,
       sum(premium_amount) AS premium_amount, min(created_date_utc) AS first_date, max(created_date_utc) AS last_date
FROM stg_transactions
WHERE status = 'unknown'
GROUP BY raw_status

SELECT received_at::DATE AS received_date, count(*) AS row_count, count(*) - count(transaction_id) AS null_ids,
       count(*) FILTER (status = 'processed' AND premium_amount < 0) AS sign_errors,
       count(*) FILTER (status = 'failed') AS failed_charges, count(*) FILTER (status = 'unknown') AS unknown_statuses,
       count(*) FILTER (premium_currency IS DISTINCT FROM 'EUR') AS foreign_currencies,
       count(*) FILTER (received_at > created_at + INTERVAL 24 HOUR) AS late_rows,
       sign_errors > row_count * 0.01 AS warn
FROM cleaned_feed
GROUP BY received_date

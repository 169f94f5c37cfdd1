SELECT count(*) AS raw_rows,
       count(*) FILTER (transaction_id IS NULL) AS null_id_rows,
       count(transaction_id) FILTER (preference = 2) AS duplicate_ids,
       count(transaction_id) FILTER (preference > 1) AS superseded_rows,
       count(*) FILTER (kept) AS transactions,
       count(*) FILTER (kept AND raw_status = 'process') AS status_typos,
       count(*) FILTER (kept AND status = 'failed') AS failed_charges,
       count(*) FILTER (kept AND status = 'refunded') AS refunds,
       count(*) FILTER (kept AND status = 'unknown') AS unknown_statuses,
       count(*) FILTER (kept AND status = 'processed' AND premium_amount < 0) AS sign_errors,
       count(*) FILTER (kept AND premium_amount IS NULL) AS null_amounts,
       count(DISTINCT premium_currency) FILTER (kept) AS currency_count
FROM (SELECT *, transaction_id IS NOT NULL AND preference = 1 AS kept FROM cleaned_feed)

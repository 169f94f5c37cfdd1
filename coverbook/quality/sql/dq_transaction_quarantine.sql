SELECT * FROM (
    SELECT transaction_id, created_at, source_party AS charged_party, premium_amount,
           source_currency AS premium_currency, source_status AS status,
           CASE WHEN transaction_id IS NULL THEN 'null_id'
                WHEN preference > 1 THEN 'superseded'
                WHEN created_at IS NULL THEN 'null_time'
                WHEN ifnull(f.charged_party, '') = '' THEN 'no_party'
                WHEN premium_amount IS NULL THEN 'null_amount'
                WHEN f.status = 'unknown' THEN 'unknown_status'
                WHEN f.premium_currency IS DISTINCT FROM 'EUR' THEN 'foreign_currency' END AS reason
    FROM cleaned_feed AS f
)
WHERE reason IS NOT NULL

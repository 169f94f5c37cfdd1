-- Every raw row of the billing feed, cleaned, with times as UTC. `preference` 1 is an id's current version.
SELECT *,
       CASE WHEN raw_status IN ('process', 'processed') THEN 'processed'
            WHEN raw_status IN ('refunded', 'failed') THEN raw_status
            ELSE 'unknown' END AS status,
       row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY created_at DESC, premium_amount DESC, raw_status DESC, charged_party DESC, premium_currency DESC,
                    source_status DESC, source_party DESC, source_currency DESC
       ) AS preference
FROM (
    SELECT transaction_id, premium_amount::DECIMAL(38, 9) AS premium_amount,
           make_timestamp(epoch_us(created_at)) AS created_at,
           make_timestamp(epoch_us(received_at)) AS received_at,
           lower(trim(charged_party, (FROM white_space))) AS charged_party,
           upper(trim(premium_currency, (FROM white_space))) AS premium_currency,
           lower(trim(status, (FROM white_space))) AS raw_status,
           status AS source_status, charged_party AS source_party, premium_currency AS source_currency
    FROM premium_transactions
)

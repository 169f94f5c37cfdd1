WITH first_load AS (
    SELECT arg_min_null(charged_party, preference) AS charged_party
    FROM cleaned_feed
    WHERE transaction_id IS NOT NULL AND received_at < TIMESTAMP '2025-01-01'
    GROUP BY transaction_id
), sides AS (
    SELECT *,
           EXISTS (FROM first_load WHERE party_key IS NOT DISTINCT FROM charged_party) AS is_stored,
           EXISTS (FROM stg_transactions WHERE party_key IS NOT DISTINCT FROM charged_party) AS is_fresh
    FROM party_rules
)
SELECT party_id, party_key, party_name, party_type,
       CASE WHEN NOT is_stored THEN 'added' WHEN is_fresh THEN 'kept' ELSE 'retired' END AS change
FROM sides
WHERE is_stored OR is_fresh

SELECT charged_party AS party_key, date_trunc('week', created_at)::DATE - days_back AS window_start, count(*) AS events,
       ifnull(sum(abs(premium_amount)) FILTER (status = 'processed'), 0) AS charged,
       ifnull(sum(premium_amount) FILTER (status = 'refunded'), 0) AS refunded,
       refunded::DOUBLE / nullif(charged, 0)::DOUBLE AS refund_rate
FROM (
    SELECT DISTINCT transaction_id, created_at, charged_party, status, premium_amount,
                    unnest([0, 7, 14, 21]) AS days_back
    FROM cleaned_feed
    WHERE transaction_id IS NOT NULL AND received_at <= created_at + INTERVAL 7 DAY
)
GROUP BY party_key, window_start

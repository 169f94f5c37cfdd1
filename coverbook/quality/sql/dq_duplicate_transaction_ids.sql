SELECT transaction_id, sum(n)::BIGINT AS row_count, count(*) AS version_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       count(*) FILTER (recency = 1) > 1 AS tied_latest,
       count(DISTINCT date_trunc('month', created_at)) > 1 AS crosses_month
FROM (
    SELECT transaction_id, created_at, count(*) AS n,
           rank() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) AS recency
    FROM cleaned_feed
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id, created_at, source_party, premium_amount, source_currency, source_status
)
GROUP BY transaction_id
HAVING sum(n) > 1

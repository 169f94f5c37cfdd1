SELECT *, gross_premium / nullif(sum(gross_premium) FILTER (is_total) OVER (), 0) AS gross_share
FROM (
    SELECT party_key, grouping(party_key) = 1 AS is_total,
           ifnull(sum(gross_premium_amount) FILTER (in_period), 0) AS gross_premium,
           ifnull(sum(net_premium_amount) FILTER (in_period), 0) AS net_premium,
           count(*) FILTER (status_key = 'refunded') AS refund_count
    FROM (
        SELECT *, transaction_date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31' AS in_period FROM fact_transactions
    )
    GROUP BY ROLLUP (party_key)
)

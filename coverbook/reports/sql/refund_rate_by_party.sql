WITH parties AS (
    SELECT party_key, ifnull(sum(gross_premium_amount), 0) AS gross_premium,
           gross_premium - ifnull(sum(net_premium_amount), 0) AS refund_impact,
           count(*) FILTER (status_key = 'refunded') AS refund_count
    FROM fact_transactions
    GROUP BY party_key
), rated AS (
    SELECT * EXCLUDE (refunded, billed),
           (sign(refunded) * ((2000000 * abs(refunded) + billed) // (2 * billed)))::DECIMAL(31, 0) * 0.000001
               AS refund_rate
    FROM (
        SELECT *, (refund_impact * 100)::HUGEINT AS refunded, nullif(gross_premium * 100, 0)::HUGEINT AS billed
        FROM parties
    )
)
SELECT *, if(refund_rate IS NULL, NULL, rank() OVER (ORDER BY refund_rate DESC)) AS refund_rank FROM rated

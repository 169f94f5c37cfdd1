WITH cells AS (
    SELECT party_name, party_type, strftime(created_date_berlin, '%Y-%m') AS month,
           sum(gross_premium_amount) AS gross, sum(net_premium_amount) AS net,
           count(*) FILTER (status_key = 'refunded') AS refunds
    FROM fact_transactions
    JOIN stg_transactions USING (transaction_id)
    LEFT JOIN dim_party USING (party_key)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), rated AS (
    -- The refund rate in whole millionths, rounded half away from zero.
    SELECT *, (gross * 100)::HUGEINT AS cents, party_name IS NOT NULL AND gross > 0 AS competes,
           sign(gross - net) * (((abs(gross - net) * 100)::HUGEINT * 2000000 + cents) // nullif(2 * cents, 0)) AS rate
    FROM cells
), billed AS (
    SELECT month, sum(gross) AS gross_premium, sum(net) AS net_premium, sum(refunds)::BIGINT AS refund_count,
           first(party_name ORDER BY gross DESC, party_name) FILTER (competes) AS largest_party,
           first(party_name ORDER BY rate DESC, party_name) FILTER (competes) AS refund_outlier
    FROM rated
    GROUP BY month
), compared AS (
    SELECT cells.month, count(*) FILTER (gross = premium) AS matches, count(*) FILTER (gross <> premium) AS differences,
           sum(abs(gross - premium)) AS abs_gap
    FROM cells
    JOIN cleaned_closing AS c ON c.party = lower(party_name) AND c.month = cells.month
    GROUP BY cells.month
), covered AS (
    SELECT strftime(calendar_date, '%Y-%m') AS month, count(DISTINCT user_id) AS active_customers,
           sum(daily_premium) AS earned_premium
    FROM contract_days
    GROUP BY ALL
)
SELECT month, ifnull(gross_premium, 0) AS gross_premium, ifnull(net_premium, 0) AS net_premium, largest_party,
       refund_outlier, ifnull(refund_count, 0) AS refund_count, ifnull(matches, 0) AS matches,
       ifnull(differences, 0) AS differences, ifnull(abs_gap, 0) AS abs_gap,
       ifnull(active_customers, 0) AS active_customers, ifnull(earned_premium, 0) AS earned_premium
FROM billed
FULL JOIN covered USING (month)
LEFT JOIN compared USING (month)

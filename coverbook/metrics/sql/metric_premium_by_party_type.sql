SELECT party_type, sum(gross_premium_amount) AS total_gross_premium, sum(net_premium_amount) AS total_net_premium,
       total_gross_premium - total_net_premium AS refund_impact, count(*) AS transaction_count
FROM described_transactions
GROUP BY party_type

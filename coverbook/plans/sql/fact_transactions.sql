SELECT transaction_id,
       (SELECT date_key FROM dim_date WHERE calendar_date = transaction_date) AS date_key,
       (SELECT party_id FROM dim_party WHERE party_key = party) AS party_id,
       status AS status_key, transaction_date, party AS party_key, premium_currency,
       gross_premium_amount, net_premium_amount
FROM int_premium_rules

SELECT transaction_id, created_at, transaction_date, party AS party_key, status AS status_key, premium_currency,
       gross_premium_amount, net_premium_amount, first_received_at
FROM int_premium_rules
JOIN (SELECT transaction_id, min(received_at) AS first_received_at FROM cleaned_feed GROUP BY ALL)
    USING (transaction_id)

SELECT line_id, l.transaction_id, ledger_premium, created_at, status, premium_amount,
       CASE WHEN status IS NULL THEN 'unmatched'
            WHEN status = 'processed' AND abs(premium_amount) = ledger_premium THEN 'agreed'
            ELSE 'differs' END AS outcome
FROM (
    SELECT line_id, transaction_id, premium::DECIMAL(38, 9) AS ledger_premium,
           make_timestamp(epoch_us(booked_at)) AS booked_at
    FROM ledger_lines
    WHERE transaction_id IS NOT NULL AND booked_at IS NOT NULL
) AS l
LEFT JOIN cleaned_feed AS f
    ON f.transaction_id = l.transaction_id AND created_at BETWEEN booked_at - INTERVAL 7 DAY AND booked_at
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY preference) = 1

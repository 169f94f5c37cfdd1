WITH items AS (
    SELECT DISTINCT line_id, transaction_id, lower(trim(party, (FROM white_space))) AS party_key, month, premium
    FROM ledger_lines
    WHERE party IS NOT NULL AND regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])')
), postings AS (
    SELECT party_key, month, premium AS itemised, -premium AS amount,
           CASE WHEN i.transaction_id IS NULL THEN 'manual_entries'
                WHEN t.transaction_id IS NULL THEN 'not_in_finance'
                WHEN (party_key = party AND month = year_month) IS NOT TRUE THEN 'booked_elsewhere'
                WHEN status = 'refunded' THEN 'refunds_booked'
                WHEN status IN ('failed', 'unknown') THEN 'failed_booked'
                ELSE 'amount_differences' END AS cause
    FROM items AS i
    LEFT JOIN int_premium_rules AS t ON t.transaction_id = i.transaction_id
    UNION ALL
    SELECT party, year_month, NULL, gross_premium_amount,
           CASE WHEN bool_or(party_key = party AND month = year_month) THEN 'amount_differences'
                WHEN count(line_id) > 0 THEN 'booked_elsewhere'
                ELSE 'not_booked' END
    FROM int_premium_rules
    LEFT JOIN items USING (transaction_id)
    WHERE year_month IS NOT NULL
    GROUP BY transaction_id, party, year_month, gross_premium_amount
)
SELECT party_key, month,
       ifnull(sum(finance_gross), 0) AS finance_gross,
       ifnull(sum(accounting_premium), 0) AS accounting_premium,
       ifnull(sum(gap), 0) AS gap,
       ifnull(sum(amount) FILTER (cause = 'manual_entries'), 0) AS manual_entries,
       ifnull(sum(amount) FILTER (cause = 'not_in_finance'), 0) AS not_in_finance,
       ifnull(sum(amount) FILTER (cause = 'booked_elsewhere'), 0) AS booked_elsewhere,
       ifnull(sum(amount) FILTER (cause = 'refunds_booked'), 0) AS refunds_booked,
       ifnull(sum(amount) FILTER (cause = 'failed_booked'), 0) AS failed_booked,
       ifnull(sum(amount) FILTER (cause = 'amount_differences'), 0) AS amount_differences,
       ifnull(sum(amount) FILTER (cause = 'not_booked'), 0) AS not_booked,
       ifnull(sum(itemised), 0) - ifnull(sum(accounting_premium), 0) AS not_itemised
FROM (FROM postings UNION ALL BY NAME FROM reconciliation_running_gap)
SEMI JOIN items USING (party_key)
GROUP BY party_key, month

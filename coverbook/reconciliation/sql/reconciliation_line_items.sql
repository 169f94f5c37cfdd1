WITH items AS (
    SELECT DISTINCT line_id, transaction_id, lower(trim(party, (FROM white_space))) AS party, month,
           premium::DECIMAL(38, 9) AS premium
    FROM ledger_lines
), judged AS (
    SELECT transaction_id, sum(i.premium) AS ledger_premium, any_value(gross_premium_amount) AS finance_gross,
           CASE WHEN count(t.transaction_id) = 0 THEN 'not_in_finance'
                WHEN count(line_id) = 0 THEN if(finance_gross > 0 AND bool_or(is_named), 'not_booked', NULL)
                WHEN bool_or(i.party IS DISTINCT FROM t.party) THEN 'other_party'
                WHEN bool_or(i.month IS DISTINCT FROM t.year_month) THEN 'other_month'
                WHEN ifnull(ledger_premium, 0) <> ifnull(finance_gross, 0) THEN 'amount_differs' END AS finding
    FROM (SELECT *, party IN (SELECT party FROM items) AS is_named FROM int_premium_rules) AS t
    FULL JOIN items AS i USING (transaction_id)
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT transaction_id, NULL::BIGINT AS line_id, finding, ledger_premium, finance_gross
FROM judged
WHERE finding IS NOT NULL
UNION ALL
SELECT NULL, line_id, 'manual_entry', premium, NULL FROM items WHERE transaction_id IS NULL

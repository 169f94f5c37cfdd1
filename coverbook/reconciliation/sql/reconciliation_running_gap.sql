WITH cells AS (
    SELECT party AS party_key, month, ifnull(gross, 0) AS finance_gross, ifnull(booked, 0) AS accounting_premium,
           finance_gross - accounting_premium AS gap
    FROM (SELECT party, year_month AS month, sum(gross_premium_amount) AS gross FROM int_premium_rules GROUP BY ALL)
    FULL JOIN (SELECT party, month, sum(premium) AS booked FROM cleaned_closing GROUP BY ALL) USING (party, month)
    WHERE party IS NOT NULL AND regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])')
)
SELECT c.*, sum(c.gap) OVER (PARTITION BY c.party_key ORDER BY c.month) AS running_gap,
       (c.gap <> 0 AND later.gap = -c.gap) IS TRUE AS reverses_next_month
FROM cells AS c
LEFT JOIN cells AS later
    ON later.party_key = c.party_key AND later.month = strftime((c.month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m')

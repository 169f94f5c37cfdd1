WITH RECURSIVE billed AS (
    SELECT replace(party, '_', ' ') AS party, year_month AS month,
           sum(gross_premium_amount) AS gross, sum(net_premium_amount) AS net, count(*) AS uses
    FROM int_premium_rules
    GROUP BY ALL
), booked AS (
    SELECT replace(party, '_', ' ') AS party, month, premium FROM cleaned_closing
), spellings AS (
    SELECT party, ifnull(sum(uses), 0) AS uses FROM (FROM billed UNION ALL BY NAME FROM booked) GROUP BY party
), slips AS (
    SELECT a.party AS longer, b.party AS other
    FROM spellings AS a
    JOIN spellings AS b ON length(b.party) >= 6 AND length(a.party) - length(b.party) IN (0, 1)
    WHERE CASE WHEN longer[:3] = other[:3] OR longer[-3:] = other[-3:] THEN list_bool_or([
        longer[:cut - 1] || longer[cut + 1:]
            = if(length(longer) = length(other), other[:cut - 1] || other[cut + 1:], other)
        FOR cut IN generate_series(1, length(longer))
    ]) END
), links(one_end, other_end) AS (
    SELECT longer, other FROM slips UNION SELECT other, longer FROM slips
), reach(origin, party) AS (
    SELECT party, party FROM spellings
    UNION
    SELECT origin, other_end FROM reach JOIN links ON one_end = party
), proper AS (
    SELECT origin, first(party ORDER BY uses DESC, party) AS name FROM reach JOIN spellings USING (party) GROUP BY origin
), finance AS (
    SELECT name, month, sum(gross) AS gross, sum(net) AS net FROM billed LEFT JOIN proper ON origin = party GROUP BY ALL
), figures AS (
    SELECT party, month, first(premium ORDER BY abs(premium - ifnull(gross, 0)), premium) AS premium
    FROM booked LEFT JOIN billed USING (party, month)
    WHERE month IS NOT NULL
    GROUP BY ALL
), accounting AS (
    SELECT name, month, sum(premium) AS premium FROM figures JOIN proper ON origin = party GROUP BY ALL
    UNION ALL
    FROM booked WHERE party IS NULL OR month IS NULL
)
SELECT name AS party_name, month, gross AS finance_gross_premium, net AS finance_net_premium,
       premium AS accounting_premium,
       ifnull(gross, 0) - ifnull(premium, 0) AS gross_vs_accounting_diff,
       ifnull(gross, 0) - ifnull(net, 0) AS refund_impact,
       CASE WHEN premium IS NULL THEN 'Accounting value is missing'
            WHEN gross IS NULL THEN 'Finance value is missing'
            ELSE if(gross = premium, 'Match', 'Difference') END AS match_status
FROM finance
FULL JOIN accounting USING (name, month)

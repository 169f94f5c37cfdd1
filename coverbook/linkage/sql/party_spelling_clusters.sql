-- Every pair of keys is compared: two are linked if cutting one character from the longer, or from both, equates them.
WITH RECURSIVE party_keys AS (
    SELECT charged_party AS party_key, count(*) AS transaction_count
    FROM stg_transactions
    WHERE party_key <> ''
    GROUP BY ALL
), slips AS (
    SELECT a.party_key AS longer, b.party_key AS other
    FROM party_keys AS a
    JOIN party_keys AS b ON length(b.party_key) >= 6 AND length(a.party_key) - length(b.party_key) IN (0, 1)
    WHERE CASE WHEN longer[:3] = other[:3] OR longer[-3:] = other[-3:] THEN list_bool_or([
        longer[:cut - 1] || longer[cut + 1:]
            = if(length(longer) = length(other), other[:cut - 1] || other[cut + 1:], other)
        FOR cut IN generate_series(1, length(longer))
    ]) END
), links(one_end, other_end) AS (
    SELECT longer, other FROM slips UNION SELECT other, longer FROM slips
), reach(origin, party_key) AS (
    SELECT party_key, party_key FROM party_keys
    UNION
    SELECT origin, other_end FROM reach JOIN links ON one_end = party_key
)
SELECT origin AS party_key, max(transaction_count) FILTER (reach.party_key = origin) AS transaction_count,
       first(reach.party_key ORDER BY transaction_count DESC, reach.party_key) AS canonical_key,
       count(*) AS cluster_size
FROM reach
JOIN party_keys USING (party_key)
GROUP BY origin

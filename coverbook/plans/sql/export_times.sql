-- Every readable time text of the contract export and its changes, with the time that it stands for.
SELECT written, try_strptime(bare, '%m/%d/%Y %H:%M') AS instant
FROM (
    SELECT written, trim(written, (FROM white_space)) AS bare
    FROM (
        SELECT unnest([acquisition_date, started_at, churned_at]) AS written FROM customer_contracts
        UNION
        SELECT unnest([acquisition_date, started_at, churned_at]) FROM contract_changes
    )
)
WHERE regexp_full_match(bare, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') AND year(instant) > 0

WITH states AS (
    SELECT *, {'premium': premium, 'churned_at': churned_at} AS terms
    FROM (FROM stg_contracts UNION ALL BY NAME FROM usable_changes)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_group, started_at, changed_at
        ORDER BY change_id DESC, premium DESC, churned_at DESC
    ) = 1
), opening AS (
    SELECT *
    FROM states
    QUALIFY lag(terms) OVER (PARTITION BY user_id, product_group, started_at ORDER BY changed_at NULLS FIRST)
        IS DISTINCT FROM terms
)
SELECT user_id, product_group, started_at, row_number() OVER contract AS version, premium, churned_at,
       changed_at AS valid_from, lead(changed_at) OVER contract AS valid_to, valid_to IS NULL AS is_current
FROM opening
WINDOW contract AS (PARTITION BY user_id, product_group, started_at ORDER BY changed_at NULLS FIRST)

-- Stored rows have no change time, so they all rank first only where a key has no change.
SELECT user_id, product_group, started_at, acquisition_date, churned_at, premium, churned_at IS NULL AS is_active,
       change_id
FROM (FROM stg_contracts UNION ALL BY NAME FROM usable_changes)
QUALIFY premium > 0
    AND rank() OVER (PARTITION BY user_id, product_group, started_at ORDER BY changed_at DESC, change_id DESC) = 1

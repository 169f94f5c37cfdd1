SELECT DISTINCT change_id, make_timestamp(epoch_us(changed_at)) AS changed_at,
       trim(user_id, (FROM white_space)) AS user_id, lower(trim(product_group, (FROM white_space))) AS product_group,
       started.instant AS started_at, sold.instant AS acquisition_date, churned.instant AS churned_at,
       premium::DECIMAL(38, 9) AS premium
FROM contract_changes AS c
JOIN export_times AS started ON started.written = c.started_at
LEFT JOIN export_times AS sold ON sold.written = c.acquisition_date
LEFT JOIN export_times AS churned ON churned.written = c.churned_at
WHERE c.changed_at IS NOT NULL AND c.user_id IS NOT NULL

SELECT user_id, product_group, acquisition_date, started_at, churned_at, premium,
       regexp_full_match(user_id, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-\d\d') AS damaged_user_id,
       (started_at::DATE < acquisition_date::DATE) IS TRUE AS starts_before_acquisition,
       (churned_at::DATE < started_at::DATE) IS TRUE AS churns_before_start,
       premium < 1 AS low_premium
FROM stg_contracts
WHERE damaged_user_id OR starts_before_acquisition OR churns_before_start OR low_premium

-- One row per contract after the changes and covered day. Division is done in whole millionths.
SELECT *,
       ((2 * (monthly_premium * 1000000)::HUGEINT + day(last_day(calendar_date))) // (2 * day(last_day(calendar_date))))
           ::DECIMAL(29, 0) * 0.000001000 AS daily_premium,
       if(calendar_date = contract_start_date, monthly_premium, 0) AS acquired_premium
FROM (
    SELECT user_id, product_group AS product_group_key, premium AS monthly_premium, is_active,
           acquisition_date::DATE AS acquisition_date, started_at::DATE AS contract_start_date,
           churned_at::DATE AS contract_end_date,
           unnest(generate_series(
               started_at::DATE, greatest(started_at::DATE, coalesce(churned_at::DATE, DATE '2025-12-31')),
               INTERVAL 1 DAY
           ))::DATE AS calendar_date
    FROM contract_changes_merge
)

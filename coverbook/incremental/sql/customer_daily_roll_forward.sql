SELECT calendar_date, user_id, product_group_key, monthly_premium, daily_premium, acquired_premium,
       accumulated_acquired_premium, contract_start_date, contract_end_date, is_active
FROM fact_customers_daily
WHERE is_active AND calendar_date > greatest(contract_start_date, DATE '2025-11-30')

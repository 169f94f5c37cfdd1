SELECT contract_start_date, contract_end_date, d.calendar_date, year, quarter, month, month_short, month_start_date,
       year_month, week_number, is_weekend, week_start_date, product_group_key, product_group_name, product_category,
       user_id, active_contract_count, daily_premium, monthly_premium, acquired_premium, accumulated_acquired_premium
FROM fact_customers_daily
LEFT JOIN dim_date AS d USING (date_key)
LEFT JOIN dim_product_group USING (product_group_key)

SELECT date_key, product_group_id, calendar_date, user_id, product_group_key, monthly_premium, daily_premium,
       1::BIGINT AS active_contract_count, acquired_premium,
       sum(acquired_premium) OVER (
           PARTITION BY user_id
           ORDER BY calendar_date, contract_start_date, product_group_key NULLS FIRST, monthly_premium,
                    acquisition_date NULLS FIRST, contract_end_date NULLS FIRST
           ROWS UNBOUNDED PRECEDING
       ) AS accumulated_acquired_premium,
       acquisition_date, contract_start_date, contract_end_date, is_active
FROM contract_days
LEFT JOIN dim_date USING (calendar_date)
LEFT JOIN dim_product_group USING (product_group_key)

SELECT calendar_date, user_id, product_group_key, monthly_premium, daily_premium, acquired_premium,
       sum(acquired_premium) OVER (
           PARTITION BY user_id
           ORDER BY calendar_date, contract_start_date, product_group_key NULLS FIRST, monthly_premium,
                    acquisition_date NULLS FIRST, contract_end_date NULLS FIRST
           ROWS UNBOUNDED PRECEDING
       ) AS accumulated_acquired_premium,
       contract_start_date, contract_end_date, is_active
FROM changed_contract_days
SEMI JOIN usable_changes USING (user_id)

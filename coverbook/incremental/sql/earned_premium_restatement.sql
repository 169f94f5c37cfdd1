SELECT product_group_key AS product_group, strftime(calendar_date, '%Y-%m') AS month,
       sum(if(is_changed, 0, daily_premium)) AS exported_earned,
       sum(if(is_changed, daily_premium, 0)) AS current_earned,
       current_earned - exported_earned AS earned_change
FROM (
    SELECT false AS is_changed, * FROM contract_days
    UNION ALL BY NAME
    SELECT true AS is_changed, * FROM changed_contract_days
)
WHERE calendar_date <= DATE '2025-12-31'
GROUP BY product_group, month

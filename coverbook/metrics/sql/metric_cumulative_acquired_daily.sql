SELECT product_category, calendar_date AS date_day, sum(premium) AS cumulative_acquired_premium
FROM stg_contracts
JOIN dim_date ON calendar_date BETWEEN started_at::DATE AND DATE '2025-12-31'
LEFT JOIN dim_product_group ON product_group_key = product_group
GROUP BY ALL

-- The contract days with all attributes that metrics can be sliced by.
SELECT *
FROM contract_days
LEFT JOIN dim_product_group USING (product_group_key)
LEFT JOIN dim_date USING (calendar_date)

-- The transaction fact with all attributes that metrics can be sliced by.
SELECT *, status_key AS status
FROM fact_transactions
LEFT JOIN dim_party USING (party_key, party_id)
LEFT JOIN dim_date USING (date_key)

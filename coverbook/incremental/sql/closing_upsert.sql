WITH winners AS (
    SELECT *
    FROM closing_csv_load
    WHERE reject_reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY party, month)
)
SELECT party, month, premium,
       if(EXISTS (FROM cleaned_closing AS c WHERE c.party = w.party AND c.month = w.month), 'updated', 'inserted')
           AS action,
       line_id
FROM winners AS w
UNION ALL
SELECT party, month, premium, 'kept', NULL FROM cleaned_closing ANTI JOIN winners USING (party, month)

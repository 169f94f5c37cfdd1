SELECT line_id, file_name,
       CASE WHEN reject_reason IS NULL THEN lower(fields[1]) END AS party,
       CASE WHEN reject_reason IS NULL THEN fields[2] END AS month,
       CASE WHEN reject_reason IS NULL THEN fields[3]::DECIMAL(38, 9) END AS premium,
       reject_reason
FROM (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM 3 THEN 'malformed'
        WHEN fields[1] IS NULL THEN 'bad_party'
        WHEN regexp_full_match(fields[2], '\d{4}-(0[1-9]|1[0-2])') IS NOT TRUE THEN 'bad_month'
        WHEN regexp_full_match(fields[3], '-?\d{1,16}(\.\d{1,9})?') IS NOT TRUE THEN 'bad_premium'
    END AS reject_reason
    FROM csv_records
    WHERE kind = 'closing'
)

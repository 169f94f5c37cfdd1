WITH timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') AND field NOT LIKE '%/0000 %'
             THEN try_strptime(field, '%m/%d/%Y %H:%M') END
        FOR field IN fields[1:3]
    ] AS times
    FROM csv_records
    WHERE kind = 'contract'
), judged AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM 6 THEN 'malformed'
        WHEN list_count(times) < list_count(fields[1:3]) THEN 'bad_time'
        WHEN NOT regexp_full_match(fields[5], '-?\d{1,16}(\.\d{1,9})?') THEN 'bad_premium'
        WHEN fields[4] IS NULL OR times[2] IS NULL OR fields[5] IS NULL
             OR fields[5]::DECIMAL(38, 9) <= 0 THEN 'invalid_contract'
    END AS reject_reason
    FROM timed
)
SELECT line_id, file_name, times[1] AS acquisition_date, times[2] AS started_at, times[3] AS churned_at,
       fields[4] AS user_id, fields[5]::DECIMAL(38, 9) AS premium, lower(fields[6]) AS product_group, reject_reason
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, file_name, reject_reason FROM judged WHERE reject_reason IS NOT NULL

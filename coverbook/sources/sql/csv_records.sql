-- The data lines of both kinds of CSV file, split into trimmed fields; no fields where the quoting is broken.
SELECT kind, line_id, file_name,
       CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           nullif(trim(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, blanks), '')
           FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM (
    SELECT *, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS record, (FROM white_space) AS blanks
    FROM (
        SELECT 'closing' AS kind, 'party,month,premium' AS header, * FROM closing_csv_lines
        UNION ALL
        SELECT 'contract', 'acquisition_date,started_at,churned_at,user_id,premium,product_group', *
        FROM contract_csv_lines
    )
)
WHERE trim(record, blanks) <> '' AND record <> header

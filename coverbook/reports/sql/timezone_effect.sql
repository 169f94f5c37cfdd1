SELECT charged_party AS party_key, month,
       ifnull(sum(gross) FILTER (month = utc), 0) AS gross_utc,
       ifnull(sum(gross) FILTER (month = berlin), 0) AS gross_berlin,
       gross_berlin - gross_utc AS gross_shift,
       count(*) FILTER (month <> utc) AS moved_in, count(*) FILTER (month <> berlin) AS moved_out
FROM (
    SELECT charged_party, if(status = 'processed', abs(premium_amount), 0) AS gross,
           strftime(created_date_utc, '%Y-%m') AS utc, strftime(created_date_berlin, '%Y-%m') AS berlin,
           unnest(list_distinct([utc, berlin])) AS month
    FROM stg_transactions
)
GROUP BY charged_party, month

-- The feed is deduplicated anew as of the close of every month in which an id has a row.
WITH id_months AS (
    SELECT DISTINCT transaction_id, date_trunc('month', created_at) AS closed_month FROM cleaned_feed
), known_at_close AS (
    SELECT *
    FROM id_months
    JOIN cleaned_feed USING (transaction_id)
    WHERE received_at < closed_month + INTERVAL 1 MONTH + INTERVAL 3 DAY
    QUALIFY preference = min(preference) OVER (PARTITION BY transaction_id, closed_month)
), sides AS (
    SELECT *, if(status = 'processed', abs(premium_amount), 0) AS gross,
           if(status = 'refunded', -premium_amount, gross) AS net
    FROM (
        SELECT true AS closed, * FROM known_at_close WHERE date_trunc('month', created_at) = closed_month
        UNION ALL BY NAME
        SELECT false AS closed, * FROM stg_transactions WHERE created_at IS NOT NULL
    )
)
SELECT charged_party AS party_key, strftime(created_at, '%Y-%m') AS month,
       ifnull(sum(gross) FILTER (closed), 0) AS closed_gross,
       ifnull(sum(gross) FILTER (NOT closed), 0) AS current_gross,
       current_gross - closed_gross AS gross_change,
       ifnull(sum(net) FILTER (closed), 0) AS closed_net, ifnull(sum(net) FILTER (NOT closed), 0) AS current_net,
       count(*) FILTER (closed) AS closed_count, count(*) FILTER (NOT closed) AS current_count
FROM sides
GROUP BY party_key, month
HAVING closed_gross <> current_gross OR closed_net <> current_net OR closed_count <> current_count

WITH tenures AS (
    SELECT product_group, (churned_at::DATE <= DATE '2025-12-31') IS TRUE AS is_event,
           greatest(if(is_event, churned_at::DATE, DATE '2025-12-31') - started_at::DATE, 0) AS tenure_days
    FROM stg_contracts
    WHERE started_at::DATE <= DATE '2025-12-31'
), risks AS (
    SELECT e.product_group, e.tenure_days, count(*) AS at_risk,
           count(*) FILTER (t.is_event AND t.tenure_days = e.tenure_days) AS churned
    FROM (SELECT DISTINCT product_group, tenure_days FROM tenures WHERE is_event) AS e
    JOIN tenures AS t ON t.product_group IS NOT DISTINCT FROM e.product_group AND t.tenure_days >= e.tenure_days
    GROUP BY e.product_group, e.tenure_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY product_group ORDER BY tenure_days) AS survival FROM risks

WITH sizes(node, row_count) AS (
    SELECT 'accounting_closing', count(*) FROM accounting_closing
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'time_spine', count(*) FROM dim_date
    UNION ALL SELECT 'stg_transactions', count(*) FROM stg_transactions
    UNION ALL SELECT 'int_premium_rules', count(*) FROM int_premium_rules
    UNION ALL SELECT 'dim_party', count(*) FROM dim_party
    UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
    UNION ALL SELECT 'mart_monthly_premiums', count(*) FROM mart_monthly_premiums
    UNION ALL SELECT 'mart_finance_vs_accounting', count(*) FROM finance_reconciliation_build
    UNION ALL SELECT 'stg_contracts', count(*) FROM stg_contracts
    UNION ALL SELECT 'dim_product_group', count(*) FROM dim_product_group
    UNION ALL SELECT 'fact_customers_daily', count(*) FROM fact_customers_daily
    UNION ALL SELECT 'mart_customer_kpis', count(*) FROM customer_kpi_build
), outcomes AS (
    SELECT model AS node, status FROM column_constraints
    UNION ALL
    SELECT model, status FROM business_rules
)
SELECT node, if(node[:4] IN ('stg_', 'int_'), 'view', 'table') AS kind, row_count,
       count(*) FILTER (status = 'ERROR') AS error_checks, count(*) FILTER (status = 'WARN') AS warning_checks
FROM sizes
LEFT JOIN outcomes USING (node)
GROUP BY ALL

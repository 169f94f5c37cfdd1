WITH counted(check_name, model, severity, failures) AS (
    SELECT 'customer_day_grain_unique', 'fact_customers_daily', 'error', count(*) FROM dq_customer_day_grain
    UNION ALL SELECT 'party_month_unique', 'mart_monthly_premiums', 'error', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM mart_monthly_premiums GROUP BY party_name, month)
    UNION ALL SELECT 'gross_non_negative', 'fact_transactions', 'error', count(*) FILTER (rule = 'gross_negative')
    FROM dq_premium_invariants
    UNION ALL SELECT 'net_not_exceeding_gross', 'fact_transactions', 'error',
                     count(*) FILTER (rule = 'net_exceeds_gross')
    FROM dq_premium_invariants
    UNION ALL SELECT 'single_currency', 'fact_transactions', 'error', (currency_count > 1)::BIGINT
              FROM dq_source_quality
    UNION ALL SELECT 'no_negative_processed', 'stg_transactions', 'warn', count(*) FROM dq_negative_processed
)
SELECT *, if(failures = 0, 'PASS', upper(severity)) AS status FROM counted

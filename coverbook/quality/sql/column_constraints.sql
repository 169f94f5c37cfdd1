WITH nulls(model, failures_by_column) AS (
    SELECT 'premium_transactions', MAP {'transaction_id': count(*) - count(transaction_id)} FROM premium_transactions
    UNION ALL SELECT 'accounting_closing', MAP {
        'party': count(*) - count(party), 'month': count(*) - count(month), 'premium': count(*) - count(premium)
    } FROM accounting_closing
    UNION ALL SELECT 'stg_transactions', MAP {
        'transaction_id': count(*) - count(transaction_id), 'status': count(*) - count(status)
    } FROM stg_transactions
    UNION ALL SELECT 'int_premium_rules', MAP {
        'transaction_id': count(*) - count(transaction_id)
    } FROM int_premium_rules
    UNION ALL SELECT 'stg_contracts', MAP {'user_id': count(*) - count(user_id)} FROM stg_contracts
    UNION ALL SELECT 'dim_date', MAP {
        'date_key': count(*) - count(date_key), 'calendar_date': count(*) - count(calendar_date)
    } FROM dim_date
    UNION ALL SELECT 'dim_party', MAP {
        'party_id': count(*) - count(party_id), 'party_key': count(*) - count(party_key)
    } FROM dim_party
    UNION ALL SELECT 'dim_product_group', MAP {
        'product_group_id': count(*) - count(product_group_id), 'product_group_key': count(*) - count(product_group_key)
    } FROM dim_product_group
    UNION ALL SELECT 'fact_transactions', MAP {
        'transaction_id': count(*) - count(transaction_id)
    } FROM fact_transactions
    UNION ALL SELECT 'fact_customers_daily', MAP {
        'calendar_date': count(*) - count(calendar_date), 'user_id': count(*) - count(user_id),
        'product_group_key': count(*) - count(product_group_key)
    } FROM fact_customers_daily
    UNION ALL SELECT 'mart_monthly_premiums', MAP {
        'party_name': count(*) - count(party_name), 'month': count(*) - count(month)
    } FROM mart_monthly_premiums
    UNION ALL SELECT 'mart_finance_vs_accounting', MAP {
        'party_name': count(*) - count(party_name), 'month': count(*) - count(month)
    } FROM finance_reconciliation_build
    UNION ALL SELECT 'mart_customer_kpis', MAP {
        'calendar_date': count(*) - count(calendar_date), 'user_id': count(*) - count(user_id)
    } FROM customer_kpi_build
), counted(model, column_name, test, failures) AS (
    SELECT model, unnest(map_keys(failures_by_column)), 'not_null', unnest(map_values(failures_by_column)) FROM nulls
    UNION ALL SELECT 'stg_transactions', 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
    UNION ALL SELECT 'dim_date', 'date_key', 'unique', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY date_key HAVING count(date_key) > 1)
    UNION ALL SELECT 'dim_date', 'calendar_date', 'unique', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY calendar_date HAVING count(calendar_date) > 1)
    UNION ALL SELECT 'dim_party', 'party_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_party GROUP BY party_id HAVING count(party_id) > 1)
    UNION ALL SELECT 'dim_party', 'party_key', 'unique', count(*)
    FROM (SELECT 1 FROM dim_party GROUP BY party_key HAVING count(party_key) > 1)
    UNION ALL SELECT 'dim_product_group', 'product_group_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_product_group GROUP BY product_group_id HAVING count(product_group_id) > 1)
    UNION ALL SELECT 'dim_product_group', 'product_group_key', 'unique', count(*)
    FROM (SELECT 1 FROM dim_product_group GROUP BY product_group_key HAVING count(product_group_key) > 1)
    UNION ALL SELECT 'fact_transactions', 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM fact_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
    UNION ALL SELECT 'stg_transactions', 'status', 'accepted_values', count(DISTINCT status)
    FROM stg_transactions WHERE status NOT IN ('processed', 'refunded', 'failed', 'unknown')
    UNION ALL SELECT 'fact_customers_daily', 'active_contract_count', 'accepted_values',
                     count(DISTINCT active_contract_count)
    FROM fact_customers_daily WHERE active_contract_count <> 1
    UNION ALL SELECT 'mart_finance_vs_accounting', 'match_status', 'accepted_values', count(DISTINCT match_status)
    FROM finance_reconciliation_build
    WHERE match_status NOT IN ('Match', 'Difference', 'Accounting value is missing', 'Finance value is missing')
    UNION ALL SELECT 'fact_transactions', 'party_key', 'relationships', count(party_key)
    FROM fact_transactions ANTI JOIN dim_party USING (party_key)
    UNION ALL SELECT 'fact_transactions', 'date_key', 'relationships', count(date_key)
    FROM fact_transactions ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fact_customers_daily', 'product_group_key', 'relationships', count(product_group_key)
    FROM fact_customers_daily ANTI JOIN dim_product_group USING (product_group_key)
)
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM counted

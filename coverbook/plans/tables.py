"""Warehouse table definitions, including partitioning and sort order."""

from coverbook.sources.store import Table

_BY_PRODUCT_AND_USER = ("product_group_key", "user_id")

ACCOUNTING_CLOSING = Table("accounting_closing")
DIM_DATE = Table("dim_date")
TIME_SPINE = Table("time_spine")
DIM_PARTY = Table("dim_party", stamped=True)
DIM_PRODUCT_GROUP = Table("dim_product_group", stamped=True)
FACT_TRANSACTIONS = Table(
    "fact_transactions", "month_start", ("transaction_id",), laid_out=True, stamped=True
)
FACT_CUSTOMERS_DAILY = Table(
    "fact_customers_daily",
    "year_month",
    _BY_PRODUCT_AND_USER,
    laid_out=True,
    stamped=True,
)
MART_MONTHLY_PREMIUMS = Table("mart_monthly_premiums")
MART_FINANCE_VS_ACCOUNTING = Table("mart_finance_vs_accounting")
MART_CUSTOMER_KPIS = Table(
    "mart_customer_kpis", "year_month", _BY_PRODUCT_AND_USER, laid_out=True
)

# Snapshot of the staged contracts used to build the daily fact. Incremental files and changes are applied to it.
EXPORTED_CONTRACTS = Table("_state/exported_contracts")

"""Data quality check definitions for the warehouse."""

from pyspark.sql.functions import col

from coverbook.plans.marts import RECONCILIATION_KEY, MATCH_STATUSES
from coverbook.plans.staging import STATUSES, is_sign_error
from coverbook.quality.checks import (
    AcceptedValues,
    Check,
    UniqueDailyGrain,
    UniqueGrain,
    NotNull,
    Relationship,
    RowRule,
    SingleValue,
    Unique,
)


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [NotNull(model, column) for column in columns]


def _primary_key_checks(model: str, *columns: str) -> list[Check]:
    return [
        *_not_null_checks(model, *columns),
        *(Unique(model, column) for column in columns),
    ]


COLUMN_CONSTRAINTS = (
    *_not_null_checks("premium_transactions", "transaction_id"),
    *_not_null_checks("accounting_closing", "party", "month", "premium"),
    *_primary_key_checks("stg_transactions", "transaction_id"),
    *_not_null_checks("stg_transactions", "status"),
    AcceptedValues("stg_transactions", "status", STATUSES),
    *_not_null_checks("int_premium_rules", "transaction_id"),
    *_not_null_checks("stg_contracts", "user_id"),
    *_primary_key_checks("dim_date", "date_key", "calendar_date"),
    *_primary_key_checks("dim_party", "party_id", "party_key"),
    *_primary_key_checks("dim_product_group", "product_group_id", "product_group_key"),
    *_primary_key_checks("fact_transactions", "transaction_id"),
    Relationship("fact_transactions", "party_key", "dim_party"),
    Relationship("fact_transactions", "date_key", "dim_date"),
    *_not_null_checks(
        "fact_customers_daily", "calendar_date", "user_id", "product_group_key"
    ),
    AcceptedValues("fact_customers_daily", "active_contract_count", (1,)),
    Relationship("fact_customers_daily", "product_group_key", "dim_product_group"),
    *_not_null_checks("mart_monthly_premiums", *RECONCILIATION_KEY),
    *_not_null_checks("mart_finance_vs_accounting", *RECONCILIATION_KEY),
    AcceptedValues("mart_finance_vs_accounting", "match_status", MATCH_STATUSES),
    *_not_null_checks("mart_customer_kpis", "calendar_date", "user_id"),
)

GROSS_NON_NEGATIVE = RowRule(
    "fact_transactions",
    lambda: col("gross_premium_amount") < 0,
    name="gross_non_negative",
)
NET_NOT_EXCEEDING_GROSS = RowRule(
    "fact_transactions",
    lambda: col("net_premium_amount") > col("gross_premium_amount"),
    name="net_not_exceeding_gross",
)
# The premium rules correct these sign errors, so a warning keeps the issue visible without failing the build.
NO_NEGATIVE_PROCESSED = RowRule(
    "stg_transactions", is_sign_error, name="no_negative_processed", severity="warn"
)

BUSINESS_RULES = (
    GROSS_NON_NEGATIVE,
    NET_NOT_EXCEEDING_GROSS,
    NO_NEGATIVE_PROCESSED,
    # Amounts are summed without currency conversion, which is only valid for a single currency.
    SingleValue("fact_transactions", "premium_currency", name="single_currency"),
    UniqueGrain("mart_monthly_premiums", RECONCILIATION_KEY, name="party_month_unique"),
    UniqueDailyGrain(
        "fact_customers_daily",
        ("user_id", "product_group_key"),
        "calendar_date",
        name="customer_day_grain_unique",
    ),
)

ALL_CHECKS = (*COLUMN_CONSTRAINTS, *BUSINESS_RULES)


def find_check(name: str) -> Check:
    for check in ALL_CHECKS:
        if check.check_name == name:
            return check
    raise ValueError(
        f"unknown check {name!r}; names look like 'single_currency' or 'dim_party.party_key.unique'"
    )

"""Input models shared by most jobs, defined as lazy plans over the raw tables in a directory.

If the directory is a built warehouse instead, the transaction fact and the reconciliation are read directly from it
and use the warehouse's time zone.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.operators.costly import ensure_min_partitions
from coverbook.plans.cover import explode_coverage_months, build_coverage_periods
from coverbook.plans.marts import aggregate_monthly_premiums, reconcile
from coverbook.plans.premiums import (
    STORAGE_COLUMNS,
    apply_premium_rules,
    build_transaction_fact,
)
from coverbook.plans.staging import stage_contracts, stage_transactions
from coverbook.plans.tables import (
    DIM_DATE,
    FACT_TRANSACTIONS,
    MART_FINANCE_VS_ACCOUNTING,
)
from coverbook.settings import REPORTING_DAY
from coverbook.sources.raw import CLOSING, CONTRACTS, TRANSACTIONS
from coverbook.sources.store import LOAD_TIME_COLUMN, TableStore


def is_warehouse(spark: SparkSession, input_dir: str) -> bool:
    """Return whether the directory contains built warehouse tables and no raw tables."""
    has_dim_date = TableStore(spark, str(input_dir)).exists(DIM_DATE)
    return has_dim_date and not any(
        source.exists(spark, input_dir) for source in (TRANSACTIONS, CONTRACTS)
    )


def read_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    return stage_transactions(TRANSACTIONS.read(spark, input_dir))


def read_transaction_fact(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    if is_warehouse(spark, input_dir):
        return (
            TableStore(spark, input_dir)
            .read(FACT_TRANSACTIONS)
            .drop(*STORAGE_COLUMNS, LOAD_TIME_COLUMN)
        )
    return build_transaction_fact(
        apply_premium_rules(read_transactions(spark, input_dir)), today
    )


def read_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    if is_warehouse(spark, input_dir):
        return TableStore(spark, input_dir).read(MART_FINANCE_VS_ACCOUNTING)
    return reconcile(
        aggregate_monthly_premiums(read_transaction_fact(spark, input_dir)),
        CLOSING.read(spark, input_dir),
    )


def read_contracts(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    return stage_contracts(
        ensure_min_partitions(CONTRACTS.read(spark, input_dir)), today
    )


def read_coverage_periods(
    spark: SparkSession, input_dir: str, today: date
) -> DataFrame:
    return build_coverage_periods(read_contracts(spark, input_dir, today), today)


def read_coverage_months(spark: SparkSession, input_dir: str, today: date) -> DataFrame:
    return explode_coverage_months(read_coverage_periods(spark, input_dir, today))

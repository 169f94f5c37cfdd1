"""Jobs that each build one warehouse model from the raw tables and return it as a DataFrame.

Views are registered as temp views. Tables are overwritten under `output_dir` and returned without the load timestamp.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.money import cast_decimals_to_money
from coverbook.plans import tables
from coverbook.plans.customer_fact import customer_fact
from coverbook.plans.dimensions import build_party_dimension, build_product_dimension
from coverbook.plans.inputs import (
    read_contracts,
    read_transaction_fact,
    read_transactions,
)
from coverbook.plans.marts import aggregate_monthly_premiums
from coverbook.plans.premiums import (
    STORAGE_COLUMNS,
    apply_premium_rules,
    build_stored_transaction_fact,
)
from coverbook.settings import REPORTING_DAY, UTC
from coverbook.sources.store import LOAD_TIME_COLUMN, TableStore


def stg_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the billing feed and deduplicate it to the latest version of each transaction."""
    return _as_view("stg_transactions", read_transactions(spark, input_dir))


def int_premium_rules(
    spark: SparkSession, input_dir: str, zone: str = UTC
) -> DataFrame:
    """Compute the corrected amount, gross and net premium, and reporting period of each transaction."""
    return _as_view(
        "int_premium_rules",
        apply_premium_rules(read_transactions(spark, input_dir), zone),
    )


def stg_contracts(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Stage valid contracts with parsed timestamps, an active flag and their duration in days."""
    return _as_view("stg_contracts", read_contracts(spark, input_dir, today))


def dim_party(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the party dimension with a surrogate key, display name and type."""
    parties = build_party_dimension(read_transactions(spark, input_dir))
    return (
        TableStore(spark, output_dir)
        .replace(tables.DIM_PARTY, parties)
        .drop(LOAD_TIME_COLUMN)
    )


def dim_product_group(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product group dimension with a surrogate key, display name and category."""
    products = build_product_dimension(read_contracts(spark, input_dir))
    return (
        TableStore(spark, output_dir)
        .replace(tables.DIM_PRODUCT_GROUP, products)
        .drop(LOAD_TIME_COLUMN)
    )


def fact_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: date = REPORTING_DAY,
    zone: str = UTC,
) -> DataFrame:
    """Build the transaction fact with gross and net premium and date and party keys, partitioned by month."""
    fact = build_stored_transaction_fact(
        read_transactions(spark, input_dir), today, zone
    )
    metadata = {"run": uuid4().hex, "today": today.isoformat(), "zone": zone}
    stored = TableStore(spark, output_dir).replace(
        tables.FACT_TRANSACTIONS, fact, metadata
    )
    return stored.drop(*STORAGE_COLUMNS, LOAD_TIME_COLUMN)


def fact_customers_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Build one fact row per contract and coverage day, partitioned by month and clustered by product and customer."""
    store = TableStore(spark, output_dir)
    fact = customer_fact(
        store.replace(
            tables.EXPORTED_CONTRACTS, read_contracts(spark, input_dir, today)
        ),
        today,
    )
    store.replace(tables.FACT_CUSTOMERS_DAILY, fact, {"today": today.isoformat()})
    return cast_decimals_to_money(
        store.read_in_small_splits(tables.FACT_CUSTOMERS_DAILY).drop(
            "year_month", LOAD_TIME_COLUMN
        )
    )


def mart_monthly_premiums(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate gross premium, net premium and transaction count by party and month."""
    monthly = cast_decimals_to_money(
        aggregate_monthly_premiums(read_transaction_fact(spark, input_dir))
    )
    return TableStore(spark, output_dir).replace(tables.MART_MONTHLY_PREMIUMS, monthly)


def _as_view(name: str, df: DataFrame) -> DataFrame:
    view = cast_decimals_to_money(df)
    view.createOrReplaceTempView(name)
    return view

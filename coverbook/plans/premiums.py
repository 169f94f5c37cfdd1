"""The gross and net premium rules, and the transaction fact built on them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, when, year

from coverbook.functions.dates import local_date, format_year_month, month_start
from coverbook.functions.money import cast_decimals_to_money
from coverbook.functions.text import surrogate_key
from coverbook.plans.dimensions import date_key
from coverbook.plans.staging import PROCESSED, REFUNDED, is_sign_error, with_local_dates
from coverbook.settings import REPORTING_DAY, UTC

# The stored fact also keeps its partition column and the columns needed to compare against later transaction versions.
_VERSION_COLUMNS = ("created_at", "premium_amount", "raw_status")
STORAGE_COLUMNS = (*_VERSION_COLUMNS, "month_start")


def gross_premium() -> Column:
    """Return the billed premium: the amount of a processed charge with sign errors corrected, otherwise 0."""
    return when(col("status") == PROCESSED, F.abs("premium_amount")).otherwise(0)


def net_premium() -> Column:
    """Return gross premium less refunds. Refund sign errors are left uncorrected so quality checks can detect them."""
    return when(col("status") == REFUNDED, -col("premium_amount")).otherwise(
        gross_premium()
    )


def apply_premium_rules(
    transactions: DataFrame, zone: str = UTC, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute gross and net premium for staged transactions, and their reporting period in time zone `zone`."""
    transaction_date = local_date("created_at", zone)
    amount = col("premium_amount")
    return transactions.select(
        "transaction_id",
        "created_at",
        transaction_date.alias("transaction_date"),
        format_year_month(transaction_date).alias("year_month"),
        year(transaction_date).cast("bigint").alias("transaction_year"),
        month(transaction_date).cast("bigint").alias("transaction_month_num"),
        col("charged_party").alias("party"),
        "premium_currency",
        "status",
        "raw_status",
        when(is_sign_error(), -amount)
        .otherwise(amount)
        .alias("corrected_premium_amount"),
        net_premium().alias("net_premium_amount"),
        gross_premium().alias("gross_premium_amount"),
        *extra_columns,
    )


def build_transaction_fact(
    premiums: DataFrame, today: date = REPORTING_DAY, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one fact row per transaction, with foreign keys to the date and party dimensions."""
    return premiums.select(
        "transaction_id",
        date_key(col("transaction_date"), today).alias("date_key"),
        surrogate_key("party").alias("party_id"),
        col("status").alias("status_key"),
        "transaction_date",
        col("party").alias("party_key"),
        "premium_currency",
        "gross_premium_amount",
        "net_premium_amount",
        *extra_columns,
    )


def build_stored_transaction_fact(
    transactions: DataFrame, today: date, zone: str
) -> DataFrame:
    """Build the fact from staged transactions, including `STORAGE_COLUMNS`, sorted within partitions for writing."""
    fact = build_transaction_fact(
        apply_premium_rules(transactions, zone, ["premium_amount"]),
        today,
        _VERSION_COLUMNS,
    )
    fact_with_month = fact.withColumn("month_start", month_start("transaction_date"))
    return cast_decimals_to_money(
        fact_with_month.sortWithinPartitions("month_start", "transaction_id")
    )


def extract_staged_transactions(fact: DataFrame) -> DataFrame:
    """Reconstruct staged transactions from the stored fact, which retains all the required columns."""
    return with_local_dates(
        fact.withColumnsRenamed({"party_key": "charged_party", "status_key": "status"})
    )

"""Staging layer: clean, cast and deduplicate raw rows before business rules are applied."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from coverbook.functions.dates import parse_export_timestamp, local_date, utc_date
from coverbook.functions.text import normalize_lower, trim_whitespace, normalize_upper
from coverbook.operators.costly import prevent_inlining
from coverbook.operators.latest import get_latest_per_key
from coverbook.settings import BERLIN, HOME_CURRENCY

PROCESSED = "processed"
REFUNDED = "refunded"
FAILED = "failed"
UNKNOWN = "unknown"
STATUSES = (PROCESSED, REFUNDED, FAILED, UNKNOWN)
PROCESSED_TYPO = "process"

# Deduplication keeps the transaction version that sorts highest by these cleaned columns. They cover every attribute
# of a version, so the result is deterministic regardless of arrival order.
VERSION_ORDER = (
    "created_at",
    "premium_amount",
    "raw_status",
    "charged_party",
    "premium_currency",
)


def mapped_status() -> Column:
    """Map the cleaned `raw_status` to an accepted status. Unexpected values and nulls map to unknown."""
    raw_status = col("raw_status")
    return (
        when(raw_status == PROCESSED_TYPO, PROCESSED)
        .when(raw_status.isin(PROCESSED, REFUNDED, FAILED), raw_status)
        .otherwise(UNKNOWN)
    )


def is_sign_error() -> Column:
    """Flag processed charges with a negative amount, which is invalid because refunds have their own status."""
    return (col("status") == PROCESSED) & (col("premium_amount") < 0)


def is_foreign_currency() -> Column:
    """Flag rows whose currency is null or differs from the home currency."""
    return ~col("premium_currency").eqNullSafe(HOME_CURRENCY)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Normalise the billing feed's text columns and map its status. Other columns pass through."""
    cleaned = feed.withColumns(
        {
            "charged_party": normalize_lower("charged_party"),
            "premium_currency": normalize_upper("premium_currency", HOME_CURRENCY),
            "raw_status": normalize_lower(
                "status", PROCESSED, PROCESSED_TYPO, REFUNDED, FAILED
            ),
        }
    )
    return cleaned.withColumn("status", mapped_status())


def get_latest_versions(feed: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest cleaned version per transaction id, with optional `aggregates` over all rows for that id."""
    rows_with_id = clean_feed(feed.where(col("transaction_id").isNotNull()))
    return get_latest_per_key(
        rows_with_id, ["transaction_id"], VERSION_ORDER, **aggregates
    )


def stage_transactions(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed to one row per transaction and add its UTC and Berlin dates."""
    return with_local_dates(
        get_latest_versions(feed).withColumn("status", mapped_status())
    )


def with_local_dates(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "transaction_id",
        "created_at",
        utc_date("created_at").alias("created_date_utc"),
        local_date("created_at", BERLIN).alias("created_date_berlin"),
        "charged_party",
        "premium_amount",
        "premium_currency",
        "raw_status",
        "status",
    )


def clean_contracts(export: DataFrame) -> DataFrame:
    """Normalise the contract export's text columns and parse its timestamps. Other columns pass through.

    Timestamps that are already parsed, e.g. by a CSV load, are left unchanged.
    """
    dtypes = dict(export.dtypes)
    columns_to_parse = [
        name
        for name in ("acquisition_date", "started_at", "churned_at")
        if dtypes[name] == "string"
    ]
    cleaned = export.withColumns(
        {
            "user_id": trim_whitespace("user_id"),
            "product_group": normalize_lower("product_group"),
            **{name: parse_export_timestamp(name) for name in columns_to_parse},
        }
    )
    return cleaned.withColumn("started_at", prevent_inlining(col("started_at")))


def is_valid_contract() -> Column:
    """Check that a contract has a user id, a start timestamp and a positive premium."""
    return (
        col("user_id").isNotNull()
        & (col("premium") > 0)
        & col("started_at").isNotNull()
    )


def stage_contracts(export: DataFrame, today: date) -> DataFrame:
    """Stage valid contracts, keeping duplicates. Any churn timestamp, even a future one, marks a contract inactive."""
    end_date = coalesce(utc_date("churned_at"), lit(today))
    return (
        clean_contracts(export)
        .where(is_valid_contract())
        .select(
            "user_id",
            "premium",
            "product_group",
            "acquisition_date",
            "started_at",
            "churned_at",
            col("churned_at").isNull().alias("is_active"),
            datediff(end_date, utc_date("started_at"))
            .cast("bigint")
            .alias("contract_duration_days"),
        )
    )


def stage_closing(closing: DataFrame) -> DataFrame:
    """Normalise the party column of the accounting close. The month is left exactly as in the source."""
    return closing.select(normalize_lower("party").alias("party"), "month", "premium")

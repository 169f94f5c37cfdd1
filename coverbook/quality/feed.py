"""Data quality reports for the billing feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from coverbook.functions.dates import utc_month
from coverbook.functions.money import total, sum_amount_if
from coverbook.operators.joins import broadcast_if_small, lookup_join
from coverbook.operators.latest import flag_latest, get_latest_per_key
from coverbook.plans.staging import (
    FAILED,
    PROCESSED_TYPO,
    REFUNDED,
    UNKNOWN,
    VERSION_ORDER,
    clean_feed,
    is_foreign_currency,
    is_sign_error,
    mapped_status,
)
from coverbook.quality.suite import GROSS_NON_NEGATIVE, NET_NOT_EXCEEDING_GROSS
from coverbook.sources.workspace import materialize_parquet

_RAW_TEXT_COLUMNS = ("status", "charged_party", "premium_currency")
_RAW_VERSION_COLUMNS = (
    "transaction_id",
    "created_at",
    "charged_party",
    "premium_amount",
    "premium_currency",
    "status",
)


def with_quarantine_reason(feed: DataFrame) -> DataFrame:
    """Return every raw row unchanged, with the first matching quarantine `reason`, or null if the row is valid.

    Only rows with duplicate ids are ranked and materialised.
    """
    cleaned = clean_feed(feed.withColumn("raw", struct(*_RAW_TEXT_COLUMNS)))
    duplicate_keys = broadcast_if_small(materialize_parquet(_find_duplicate_ids(feed)))
    duplicate_rows = lookup_join(
        cleaned, duplicate_keys, ["transaction_id"], "left_semi"
    )
    ranked = materialize_parquet(
        flag_latest(
            duplicate_rows,
            ["transaction_id"],
            [*VERSION_ORDER, "raw", "received_at"],
            "is_current",
        )
    )
    unique_rows = lookup_join(
        cleaned, duplicate_keys, ["transaction_id"], "left_anti"
    ).withColumn("is_current", lit(True))
    reason = (
        when(col("transaction_id").isNull(), "null_id")
        .when(~col("is_current"), "superseded")
        .when(col("created_at").isNull(), "null_time")
        .when(coalesce("charged_party", lit("")) == "", "no_party")
        .when(col("premium_amount").isNull(), "null_amount")
        .when(col("status") == UNKNOWN, "unknown_status")
        .when(is_foreign_currency(), "foreign_currency")
    )
    raw_columns = [
        f"raw.{name}" if name in _RAW_TEXT_COLUMNS else name for name in feed.columns
    ]
    return unique_rows.unionByName(ranked).select(*raw_columns, reason.alias("reason"))


def _find_duplicate_ids(feed: DataFrame) -> DataFrame:
    counts = (
        feed.where(col("transaction_id").isNotNull()).groupBy("transaction_id").count()
    )
    return counts.where(col("count") > 1).drop("count")


def duplicate_ids(feed: DataFrame) -> DataFrame:
    """Summarise duplicate ids in the raw feed. One version means exact duplicates; more mean conflicting rows.

    Duplicates are rare, so they are detected from the id column alone before versions are compared.
    """
    rows_with_id = feed.where(col("transaction_id").isNotNull())
    duplicate_keys = _find_duplicate_ids(feed)
    versions = (
        lookup_join(rows_with_id, duplicate_keys, ["transaction_id"], "left_semi")
        .groupBy(*_RAW_VERSION_COLUMNS)
        .count()
    )
    counts_by_timestamp = versions.groupBy("transaction_id", "created_at").agg(
        F.sum("count").alias("rows"), count("*").alias("versions")
    )
    first_created_at = F.min("created_at")
    last_created_at = F.max("created_at")
    return counts_by_timestamp.groupBy("transaction_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("version_count"),
        first_created_at.alias("first_created_at"),
        last_created_at.alias("last_created_at"),
        (F.max(struct("created_at", "versions"))["versions"] > 1).alias("tied_latest"),
        (~utc_month(first_created_at).eqNullSafe(utc_month(last_created_at))).alias(
            "crosses_month"
        ),
    )


def find_unmapped_statuses(transactions: DataFrame) -> DataFrame:
    """Summarise the source statuses that map to unknown and the premium excluded from totals as a result."""
    unmapped = transactions.where(col("status") == UNKNOWN)
    return unmapped.groupBy("raw_status").agg(
        count("*").alias("transaction_count"),
        count_distinct("charged_party").alias("party_count"),
        F.sum("premium_amount").alias("premium_amount"),
        F.min("created_date_utc").alias("first_date"),
        F.max("created_date_utc").alias("last_date"),
    )


def build_quality_scorecard(feed: DataFrame) -> DataFrame:
    """Count the feed's known issues in a single pass, first over raw rows and then over the latest versions."""
    latest = get_latest_per_key(
        clean_feed(feed), ["transaction_id"], VERSION_ORDER, rows=count("*")
    )
    has_id = col("transaction_id").isNotNull()
    row_count = col("rows")
    status = col("status")
    issues = {
        "status_typos": col("raw_status") == PROCESSED_TYPO,
        "failed_charges": status == FAILED,
        "refunds": status == REFUNDED,
        "unknown_statuses": status == UNKNOWN,
        "sign_errors": is_sign_error(),
        "null_amounts": col("premium_amount").isNull(),
    }
    return latest.withColumn("status", mapped_status()).agg(
        total(row_count).alias("raw_rows"),
        sum_amount_if(~has_id, row_count).alias("null_id_rows"),
        count_if(has_id & (row_count > 1)).alias("duplicate_ids"),
        sum_amount_if(has_id, row_count - 1).alias("superseded_rows"),
        count_if(has_id).alias("transactions"),
        *(
            count_if(has_id & condition).alias(name)
            for name, condition in issues.items()
        ),
        count_distinct(when(has_id, col("premium_currency"))).alias("currency_count"),
    )


def find_invariant_violations(fact: DataFrame) -> DataFrame:
    """Return one row per transaction and violated premium rule."""
    rules = {
        "gross_negative": GROSS_NON_NEGATIVE,
        "net_exceeds_gross": NET_NOT_EXCEEDING_GROSS,
    }
    violations = [when(check.row_fault(), rule) for rule, check in rules.items()]
    return fact.where(coalesce(*violations).isNotNull()).select(
        "transaction_id",
        explode(array_compact(array(*violations))).alias("rule"),
        "transaction_date",
        "party_key",
        "status_key",
        "gross_premium_amount",
        "net_premium_amount",
    )

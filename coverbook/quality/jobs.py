"""Jobs that validate the warehouse models and report data quality issues in the sources."""

import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverbook.functions.money import cast_decimals_to_money
from coverbook.operators.joins import union_all
from coverbook.plans.inputs import (
    read_contracts,
    read_coverage_months,
    read_coverage_periods,
    read_transaction_fact,
    read_transactions,
)
from coverbook.plans.staging import stage_closing
from coverbook.quality import contracts, feed, orphans
from coverbook.quality.checks import Check
from coverbook.quality.suite import (
    BUSINESS_RULES,
    COLUMN_CONSTRAINTS,
    NO_NEGATIVE_PROCESSED,
)
from coverbook.session import SMALL_TASK_CONF, configured
from coverbook.settings import REPORTING_DAY
from coverbook.sources.raw import CLOSING, LEDGER, TRANSACTIONS
from coverbook.sources.store import Table, TableStore
from coverbook.sources.workspace import checkpoint_summary, materialize_parquet
from coverbook.warehouse.build import check_raw_tables
from coverbook.warehouse.nodes import BuildContext

log = logging.getLogger(__name__)

CLEAN_TRANSACTIONS = Table("transactions_clean")
QUARANTINED_TRANSACTIONS = Table("transactions_quarantined")


def column_constraints(
    spark: SparkSession,
    input_dir: str,
    today: date = REPORTING_DAY,
    strict: bool = False,
) -> DataFrame:
    """Run all uniqueness, not-null, accepted-values and relationship checks. Strict mode raises on errors."""
    results = _run_check_suite(
        COLUMN_CONSTRAINTS, BuildContext(spark, input_dir, today), strict
    )
    return results.select("model", "column_name", "test", "failures", "status")


def business_rules(
    spark: SparkSession,
    input_dir: str,
    today: date = REPORTING_DAY,
    strict: bool = False,
) -> DataFrame:
    """Run the premium, currency and table grain checks. Strict mode raises on errors but not on warnings."""
    results = _run_check_suite(
        BUSINESS_RULES, BuildContext(spark, input_dir, today), strict
    )
    return results.select("check_name", "model", "severity", "failures", "status")


def dq_transaction_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw feed into clean and quarantine tables, and return the quarantined rows with their reasons."""
    store = TableStore(spark, output_dir)
    raw = TRANSACTIONS.read(spark, input_dir)
    flagged = cast_decimals_to_money(feed.with_quarantine_reason(raw))
    clean = store.replace(
        CLEAN_TRANSACTIONS, flagged.where(col("reason").isNull()).drop("reason")
    )
    quarantined = store.replace(
        QUARANTINED_TRANSACTIONS, flagged.where(col("reason").isNotNull())
    )
    input_count = raw.count()
    output_count = union_all([clean, quarantined]).count()
    if output_count != input_count:
        raise RuntimeError(
            f"the clean and quarantined tables hold {output_count} rows, but the feed has {input_count}"
        )
    return quarantined.drop("received_at")


def dq_duplicate_transaction_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate ids in the raw feed, distinguishing exact duplicates from conflicting versions."""
    return feed.duplicate_ids(TRANSACTIONS.read(spark, input_dir))


def dq_unmapped_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report unmapped source statuses and the premium excluded from totals as a result."""
    return cast_decimals_to_money(
        feed.find_unmapped_statuses(read_transactions(spark, input_dir))
    )


def dq_source_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a one-row scorecard of the billing feed's known data quality issues."""
    return feed.build_quality_scorecard(TRANSACTIONS.read(spark, input_dir))


def dq_premium_invariants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report transactions with negative gross premium or net above gross. Log an error if any are found."""
    violations = checkpoint_summary(
        feed.find_invariant_violations(read_transaction_fact(spark, input_dir))
    )
    if violation_count := violations.count():
        log.error("premium invariants are broken %d times", violation_count)
    return cast_decimals_to_money(violations)


def dq_negative_processed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report processed charges with a negative source amount. If any are found, log a warning without failing."""
    violations = NO_NEGATIVE_PROCESSED.offenders(
        {"stg_transactions": read_transactions(spark, input_dir)}
    )
    detail_columns = (
        "transaction_id",
        "created_at",
        "premium_amount",
        "charged_party",
        "status",
    )
    charges = checkpoint_summary(violations.select(*detail_columns))
    if violation_count := charges.count():
        log.warning(
            "%d processed charges arrived with a negative amount", violation_count
        )
    return cast_decimals_to_money(charges)


def dq_orphan_keys(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Report fact dates outside the calendar, and closing parties and ledger entries with no matching transaction."""
    transactions = read_transactions(spark, input_dir)
    periods = read_coverage_periods(spark, input_dir, today)
    closing = stage_closing(CLOSING.read(spark, input_dir))
    ledger_ids, feed_ids = (
        source.read(spark, input_dir).select("transaction_id")
        for source in (LEDGER, TRANSACTIONS)
    )
    orphans_by_relation = {
        "transaction_date": orphans.find_dates_outside_calendar(
            transactions.select("created_date_utc"), today
        ),
        "contract_day": orphans.find_coverage_outside_calendar(periods, today),
        "closing_party": orphans.find_orphan_keys(
            closing.select("party"), transactions.select("charged_party")
        ),
        "ledger_transaction": orphans.find_orphan_keys(ledger_ids, feed_ids),
    }
    orphan_keys = union_all(
        keys.select(
            lit(relation).alias("relation"),
            col("key_value").cast("string"),
            "row_count",
        )
        for relation, keys in orphans_by_relation.items()
    )
    with configured(spark, SMALL_TASK_CONF):
        return materialize_parquet(orphan_keys)


def dq_customer_day_grain(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Report duplicate customer, product and day combinations in the daily fact."""
    return cast_decimals_to_money(
        contracts.find_duplicate_customer_days(
            read_coverage_months(spark, input_dir, today)
        )
    )


def dq_proration_drift(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Report the rounding drift between summed daily premiums and the monthly premium, by month."""
    return cast_decimals_to_money(
        contracts.compute_proration_drift(read_coverage_months(spark, input_dir, today))
    )


def dq_contract_issues(
    spark: SparkSession, input_dir: str, min_premium: Decimal = Decimal("1.00")
) -> DataFrame:
    """Report contracts with a spreadsheet-corrupted id, out-of-order dates or an implausibly low premium."""
    return cast_decimals_to_money(
        contracts.find_contract_issues(read_contracts(spark, input_dir), min_premium)
    )


def _run_check_suite(
    checks: Sequence[Check], context: BuildContext, strict: bool
) -> DataFrame:
    run = check_raw_tables(context, checks)
    if strict:
        run.fail_on_errors()
    return run.check_results

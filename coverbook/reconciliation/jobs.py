"""Jobs that measure the gap between finance and accounting and identify its causes."""

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.money import cast_decimals_to_money
from coverbook.plans.inputs import (
    read_reconciliation,
    read_transaction_fact,
    read_transactions,
)
from coverbook.reconciliation import overview
from coverbook.reconciliation.bases import compare_bases, scan_cutoffs
from coverbook.reconciliation.bridge import build_gap_bridge
from coverbook.reconciliation.combinations import find_gap_combinations
from coverbook.reconciliation.evidence import (
    draw_audit_sample,
    find_open_gaps,
    find_single_candidates,
)
from coverbook.reconciliation.line_items import find_line_item_exceptions
from coverbook.session import SMALL_TASK_CONF, configured
from coverbook.sources.raw import CLOSING, LEDGER, TRANSACTIONS
from coverbook.sources.store import Table, TableStore
from coverbook.sources.workspace import checkpoint_summary, materialize_parquet

ALERTS = Table("reconciliation_alerts")


def reconciliation_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize partner month match counts and the gross and net gaps to accounting."""
    return cast_decimals_to_money(
        overview.summary(read_reconciliation(spark, input_dir))
    )


def reconciliation_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the alerts table with the mismatched partner months, ranked by absolute gap within each month."""
    alerts = cast_decimals_to_money(
        overview.build_alerts(read_reconciliation(spark, input_dir))
    )
    return TableStore(spark, output_dir).replace(ALERTS, alerts)


def reconciliation_running_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the running gap per partner key to distinguish timing differences from permanent ones."""
    return cast_decimals_to_money(
        overview.compute_running_gaps(
            read_transaction_fact(spark, input_dir), CLOSING.read(spark, input_dir)
        )
    )


def reconciliation_basis_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score six definitions of finance premium against the accounting close."""
    scores = compare_bases(
        TRANSACTIONS.read(spark, input_dir), CLOSING.read(spark, input_dir)
    )
    with configured(spark, SMALL_TASK_CONF):
        return checkpoint_summary(cast_decimals_to_money(scores))


def reconciliation_cutoff_scan(
    spark: SparkSession, input_dir: str, max_shift_hours: int = 24
) -> DataFrame:
    """Score each hourly shift of the month-end cut-off against the accounting close."""
    closing = CLOSING.read(spark, input_dir)
    return cast_decimals_to_money(
        scan_cutoffs(read_transactions(spark, input_dir), closing, max_shift_hours)
    )


def reconciliation_line_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile ledger line items with transactions and return each exception with its cause."""
    return cast_decimals_to_money(
        find_line_item_exceptions(
            read_transaction_fact(spark, input_dir), LEDGER.read(spark, input_dir)
        )
    )


def reconciliation_gap_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find single transactions that could exactly explain the gap in each mismatched partner month."""
    transactions = read_transactions(spark, input_dir)
    return cast_decimals_to_money(
        find_single_candidates(
            transactions, find_open_gaps(transactions, CLOSING.read(spark, input_dir))
        )
    )


def reconciliation_gap_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down the full monthly gap between finance and the close by cause, for each partner in the ledger."""
    fact = read_transaction_fact(spark, input_dir)
    closing = CLOSING.read(spark, input_dir)
    return cast_decimals_to_money(
        build_gap_bridge(fact, LEDGER.read(spark, input_dir), closing)
    )


def reconciliation_gap_combinations(
    spark: SparkSession, input_dir: str, edge_hours: int = 24, most_members: int = 4
) -> DataFrame:
    """Find sets of refunded, failed or month-boundary transactions that sum to a gap no single transaction explains.

    `most_members` is the maximum size of a mixed-cause set. Larger sets are more likely to match by chance.
    """
    transactions = materialize_parquet(
        read_transactions(spark, input_dir).drop(
            "created_date_utc", "created_date_berlin"
        )
    )
    gaps = find_open_gaps(transactions, CLOSING.read(spark, input_dir))
    return cast_decimals_to_money(
        find_gap_combinations(transactions, gaps, edge_hours, most_members)
    )


def audit_sample(
    spark: SparkSession, input_dir: str, size: int = 5, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of charges from each mismatched partner month for manual review."""
    transactions = read_transactions(spark, input_dir)
    return cast_decimals_to_money(
        draw_audit_sample(
            transactions,
            find_open_gaps(transactions, CLOSING.read(spark, input_dir)),
            size,
            seed,
        )
    )

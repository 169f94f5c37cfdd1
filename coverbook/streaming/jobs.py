"""Streaming jobs that each refresh one live table under `output_dir` and return it.

With `landing_dir`, a job processes new files in `<landing_dir>/<raw table>/`. Otherwise it replays the raw tables in
`input_dir`, split into `batches` batches. In both modes, a rerun resumes where the previous run stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.inputs import read_contracts
from coverbook.sources.raw import CLOSING
from coverbook.sources.store import TableStore
from coverbook.streaming.feed_monitor import FeedMonitor
from coverbook.streaming.ledger_match import LedgerMatch
from coverbook.streaming.live_table import LiveTable
from coverbook.streaming.portfolio import LivePortfolio
from coverbook.streaming.premiums import MonthlyPremiums, OpenItems
from coverbook.streaming.refund_windows import RefundWindows
from coverbook.streaming.replay import replay


def stream_monthly_premiums(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Refresh monthly premium per partner, handling duplicate, restated and late-arriving charges."""
    return _refresh_and_read(
        MonthlyPremiums(TableStore(spark, output_dir)), input_dir, landing_dir, batches
    )


def stream_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Refresh the open items by reconciling streamed transactions against the stored accounting close."""
    open_items = OpenItems(
        TableStore(spark, output_dir), CLOSING.read(spark, input_dir)
    )
    return _refresh_and_read(open_items, input_dir, landing_dir, batches)


def stream_feed_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Track sign errors, invalid statuses, missing IDs, foreign currencies and late rows per arrival date."""
    return _refresh_and_read(
        FeedMonitor(TableStore(spark, output_dir)), input_dir, landing_dir, batches
    )


def stream_refund_rate_sliding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Refresh each partner's refund rate over four-week sliding windows."""
    return _refresh_and_read(
        RefundWindows(TableStore(spark, output_dir)), input_dir, landing_dir, batches
    )


def stream_ledger_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Match ledger lines to charges, flagging lines that have no recent charge or disagree with it."""
    return _refresh_and_read(
        LedgerMatch(TableStore(spark, output_dir)), input_dir, landing_dir, batches
    )


def stream_open_portfolio(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Refresh contract counts, churn and active premium per product from the contract change stream."""
    portfolio = LivePortfolio(
        TableStore(spark, output_dir), read_contracts(spark, input_dir)
    )
    return _refresh_and_read(portfolio, input_dir, landing_dir, batches)


def _refresh_and_read(
    live_table: LiveTable, input_dir: str, landing_dir: str | None, batches: int
) -> DataFrame:
    if landing_dir:
        live_table.catch_up(landing_dir)
    else:
        replay(live_table, input_dir, batches)
    return live_table.read()

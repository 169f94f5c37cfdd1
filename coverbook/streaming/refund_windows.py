"""Refund rate per partner over sliding event-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, explode, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from coverbook.functions.columns import sum_columns
from coverbook.functions.dates import add_hours, utc_date
from coverbook.functions.money import cast_decimals_to_money, safe_divide, sum_amount_if
from coverbook.operators.joins import filter_by_batch_ids, union_all
from coverbook.plans.staging import PROCESSED, REFUNDED, clean_feed
from coverbook.sources.raw import TRANSACTIONS
from coverbook.sources.store import Table
from coverbook.sources.workspace import checkpoint_summary
from coverbook.streaming.live_table import LiveTable
from coverbook.streaming.state import append_once, update_once

WINDOW_WEEKS = 4
ALLOWED_LATENESS_DAYS = 7

_EVENT_COLUMNS = (
    "transaction_id",
    "created_at",
    "charged_party",
    "status",
    "premium_amount",
)
_WINDOW_KEY = ("party_key", "window_start")


class RefundWindows(LiveTable):
    """Four-week windows starting every Monday. Duplicates count once; a restated version counts as a new event.

    Rows received more than a week after creation are routed to `late_rows`. All other events are stored in
    `events` for deduplication, so files can arrive in any order.
    """

    name = "live_refund_windows"
    sources = (TRANSACTIONS,)
    windows = Table(name, "quarter_start", laid_out=True)
    events = Table("live_refund_windows_events", cluster_by=("transaction_id",))
    late_rows = Table("live_refund_windows_late_rows", cluster_by=("received_at",))

    def read(self) -> DataFrame:
        return self.store.read(self.windows).drop("quarter_start")

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        self.store.create(
            self.windows,
            _aggregate_windows(
                _explode_windows(_aggregate_weekly(_extract_events(feed)))
            ).schema,
        )
        return {"windows": feed.writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            self.store, self.late_rows, batch_df.where(_is_too_late()), batch_id
        )
        events = _extract_events(batch_df)
        new_events = events.distinct()
        if self.store.exists(self.events):
            seen_events = filter_by_batch_ids(
                self.store.read(self.events), events, col("transaction_id")
            )
            new_events = _deduplicate_events(events, seen_events)
        deltas = _explode_windows(
            checkpoint_summary(
                _aggregate_weekly(
                    append_once(self.store, self.events, new_events, batch_id)
                )
            )
        )
        update_once(
            self.store,
            self.windows,
            deltas,
            batch_id,
            lambda existing: _aggregate_windows(union_all([existing, deltas])),
        )


def _is_too_late() -> Column:
    return col("received_at") > add_hours("created_at", ALLOWED_LATENESS_DAYS * 24)


def _extract_events(feed: DataFrame) -> DataFrame:
    return clean_feed(
        feed.where(col("transaction_id").isNotNull() & ~_is_too_late())
    ).select(*_EVENT_COLUMNS)


def _deduplicate_events(events: DataFrame, seen_events: DataFrame) -> DataFrame:
    """Return the distinct events not in `seen_events`. One shuffle removes both duplicates and seen events."""
    combined = events.withColumn("is_seen", lit(False)).union(
        seen_events.select(*_EVENT_COLUMNS, lit(True))
    )
    return (
        combined.groupBy(*_EVENT_COLUMNS)
        .agg(F.max("is_seen").alias("is_seen"))
        .where(~col("is_seen"))
        .drop("is_seen")
    )


def _aggregate_weekly(events: DataFrame) -> DataFrame:
    status = col("status")
    amount = col("premium_amount")
    week = trunc(utc_date("created_at"), "week")
    return events.groupBy(
        col("charged_party").alias("party_key"), week.alias("week")
    ).agg(
        count("*").alias("events"),
        sum_amount_if(status == PROCESSED, F.abs(amount)).alias("charged"),
        sum_amount_if(status == REFUNDED, amount).alias("refunded"),
    )


def _explode_windows(weekly_totals: DataFrame) -> DataFrame:
    """Explode weekly totals into one row per window containing the week, to avoid replicating individual events."""
    window_starts = array(
        *(date_sub("week", 7 * week_offset) for week_offset in range(WINDOW_WEEKS))
    )
    windows = weekly_totals.withColumn("window_start", explode(window_starts))
    return windows.withColumn("quarter_start", trunc("window_start", "quarter"))


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    totals = windows.groupBy(*_WINDOW_KEY, "quarter_start").agg(
        *sum_columns("events", "charged", "refunded")
    )
    return cast_decimals_to_money(totals).withColumn(
        "refund_rate", safe_divide(col("refunded"), col("charged"))
    )

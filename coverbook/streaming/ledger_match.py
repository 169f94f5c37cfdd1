"""Streaming reconciliation of accounting ledger lines against the billing feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from coverbook.functions.dates import add_hours, utc_month
from coverbook.functions.money import cast_decimals_to_money
from coverbook.operators.as_of import as_of_join
from coverbook.operators.joins import lookup_join, filter_by_batch_ids, union_all
from coverbook.plans.staging import PROCESSED, clean_feed, mapped_status
from coverbook.sources.raw import LEDGER, TRANSACTIONS
from coverbook.sources.store import Table
from coverbook.sources.workspace import checkpoint_summary
from coverbook.streaming.live_table import LiveTable
from coverbook.streaming.state import append_once, update_once

MATCH_WITHIN_DAYS = 7

# A prefix of the version sort order. The remaining columns only break ties between charges with the same outcome.
_CHARGE_COLUMNS = ("created_at", "premium_amount", "raw_status")
_LINE_COLUMNS = ("line_id", "transaction_id", "ledger_premium", "booked_at")

_OUTCOME_SCHEMA = (
    "line_id bigint, transaction_id bigint, ledger_premium decimal(38,9), created_at timestamp, status string, "
    "premium_amount decimal(38,9), outcome string, month_booked date"
)


class LedgerMatch(LiveTable):
    """Match outcome per ledger line, based on the latest version of its charge in the week before booking.

    Either side can arrive arbitrarily late, and a late charge must correct an outcome that was already written.
    A stream-stream join cannot retract rows, so both sides are stored in `arrivals`, and each micro-batch recomputes
    the outcomes for the transaction IDs it contains.
    """

    name = "live_ledger_match"
    sources = (TRANSACTIONS, LEDGER)
    arrivals = Table("live_ledger_match_arrivals", cluster_by=("transaction_id",))
    outcomes = Table(name, "month_booked")

    def read(self) -> DataFrame:
        return self.store.read(self.outcomes).drop("month_booked")

    def _writers(
        self, feed: DataFrame, ledger: DataFrame
    ) -> dict[str, DataStreamWriter]:
        self.store.create(self.outcomes, _OUTCOME_SCHEMA)
        charges = clean_feed(
            feed.dropna(subset=["transaction_id", "created_at"])
        ).select("transaction_id", *_CHARGE_COLUMNS)
        lines = ledger.dropna(subset=["transaction_id", "booked_at"]).withColumnRenamed(
            "premium", "ledger_premium"
        )
        return {
            "outcomes": union_all(
                [charges, lines.select(*_LINE_COLUMNS)]
            ).writeStream.foreachBatch(self.take)
        }

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        appended = append_once(self.store, self.arrivals, batch_df, batch_id)
        history = self.store.read(self.arrivals)
        is_line = col("line_id").isNotNull()
        lines = checkpoint_summary(
            filter_by_batch_ids(history.where(is_line), appended, col("transaction_id"))
            .select(*_LINE_COLUMNS)
            .distinct()
        )
        new_outcomes = _match_ledger_lines(
            lines,
            filter_by_batch_ids(history.where(~is_line), lines, col("transaction_id")),
        )

        def upsert_outcomes(existing: DataFrame) -> DataFrame:
            return lookup_join(
                existing, lines.select("line_id"), ["line_id"], "left_anti"
            ).unionByName(new_outcomes)

        update_once(
            self.store, self.outcomes, _with_month(lines), batch_id, upsert_outcomes
        )


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month_booked", utc_month("booked_at"))


def _match_ledger_lines(lines: DataFrame, charges: DataFrame) -> DataFrame:
    joined = as_of_join(
        _with_month(lines),
        "booked_at",
        charges,
        ["transaction_id"],
        _CHARGE_COLUMNS,
        "charge",
    )
    is_recent = col("charge.created_at") >= add_hours(
        "booked_at", -MATCH_WITHIN_DAYS * 24
    )
    matched = joined.withColumn("charge", when(is_recent, col("charge"))).select(
        "*", "charge.*"
    )
    has_charge = col("charge").isNotNull()
    is_reconciled = (col("status") == PROCESSED) & (
        F.abs("premium_amount") == col("ledger_premium")
    )
    return cast_decimals_to_money(
        matched.withColumn("status", when(has_charge, mapped_status()))
    ).select(
        "line_id",
        "transaction_id",
        "ledger_premium",
        "created_at",
        "status",
        "premium_amount",
        when(~has_charge, "unmatched")
        .when(is_reconciled, "agreed")
        .otherwise("differs")
        .alias("outcome"),
        "month_booked",
    )

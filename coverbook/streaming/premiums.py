"""Monthly premiums and open reconciliation items, streamed from the billing feed. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from coverbook.functions.columns import sum_columns
from coverbook.functions.dates import parse_year_month, format_year_month, utc_month
from coverbook.functions.money import cast_decimals_to_money
from coverbook.plans.dimensions import with_party_attributes
from coverbook.plans.marts import RECONCILIATION_KEY, MATCH, reconcile
from coverbook.plans.premiums import gross_premium, net_premium
from coverbook.plans.staging import VERSION_ORDER, clean_feed, mapped_status
from coverbook.sources.raw import TRANSACTIONS
from coverbook.sources.store import Table, TableStore, collect_partition_values
from coverbook.streaming.live_table import LiveTable
from coverbook.streaming.state import BATCH_COLUMN, has_batch, log_versions

_AGGREGATE_KEY = ("party_name", "party_type", "month_start")

# A sum must revert to null when its last value is retracted, so each sum is stored with its non-null count.
_AGGREGATE_SCHEMA = (
    "party_name string, party_type string, month_start date, gross_premium_amount decimal(38,9), "
    "net_premium_amount decimal(38,9), transaction_count bigint, gross_values bigint, net_values bigint"
)


class MonthlyPremiums(LiveTable):
    """Premium per partner and month. A restatement retracts the previous version, and empty groups are removed."""

    name = "live_monthly_premiums"
    sources = (TRANSACTIONS,)
    versions = Table("live_monthly_premiums_log", cluster_by=("transaction_id",))
    cells = Table(name, "month_start")

    def read(self) -> DataFrame:
        return _to_mart(self.store.read(self.cells))

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        self.store.create(self.cells, _AGGREGATE_SCHEMA)
        return {"cells": feed.drop("received_at").writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = clean_feed(batch_df.dropna(subset="transaction_id")).select(
            "transaction_id", *VERSION_ORDER
        )
        changes = log_versions(
            self.store, self.versions, versions, batch_id, ["transaction_id"]
        )
        changes = changes.withColumns(
            {"month_start": utc_month("created_at"), "status": mapped_status()}
        )
        self._update_months(
            changes, collect_partition_values(self.cells, changes), batch_id
        )

    def _update_months(self, changes: DataFrame, months: list, batch_id: int) -> None:
        if not has_batch(self.store, self.cells, batch_id):
            aggregates = _apply_changes(self.store.read(self.cells, months), changes)
            self.store.replace_partitions(
                self.cells, aggregates, months, {BATCH_COLUMN: batch_id}
            )


class OpenItems(MonthlyPremiums):
    """Partner-months whose premium does not reconcile with the raw `closing`, which must remain unchanged."""

    name = "live_open_items"
    versions = Table("live_open_items_log", cluster_by=("transaction_id",))
    cells = Table("live_open_items_premiums", "month_start")
    items = Table(name, "month_start")

    def __init__(self, store: TableStore, closing: DataFrame):
        super().__init__(store)
        self.closing = closing

    def read(self) -> DataFrame:
        return self.store.read(self.items).drop("month_start")

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        writers = super()._writers(feed)
        if not self.store.exists(self.items):
            self.store.replace(
                self.items, _find_open_items(self.store.read(self.cells), self.closing)
            )
        return writers

    def _update_months(self, changes: DataFrame, months: list, batch_id: int) -> None:
        super()._update_months(changes, months, batch_id)
        month = parse_year_month("month")
        closing = self.closing.where(
            month.isin(months) | (month.isNull() & lit(None in months))
        )
        open_items = _find_open_items(self.store.read(self.cells, months), closing)
        self.store.replace_partitions(
            self.items, open_items, months, {BATCH_COLUMN: batch_id}
        )


def _apply_changes(aggregates: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the signed versions in `changes` to the existing `aggregates`."""
    sign = col("sign")
    delta_exprs = [F.sum(sign).alias("transaction_count")]
    total_exprs = sum_columns("transaction_count")
    for premium_type, amount in {
        "gross": gross_premium(),
        "net": net_premium(),
    }.items():
        premium_column = f"{premium_type}_premium_amount"
        count_column = f"{premium_type}_values"
        delta_exprs += [
            F.sum(when(sign > 0, amount).otherwise(-amount)).alias(premium_column),
            F.sum(when(amount.isNotNull(), sign)).alias(count_column),
        ]
        total_exprs += [
            when(F.sum(count_column) > 0, F.sum(premium_column)).alias(premium_column),
            *sum_columns(count_column),
        ]
    deltas = changes.groupBy(
        col("charged_party").alias("party_key"), "month_start"
    ).agg(*delta_exprs)
    totals = (
        aggregates.unionByName(with_party_attributes(deltas).drop("party_key"))
        .groupBy(*_AGGREGATE_KEY)
        .agg(*total_exprs)
    )
    return totals.where(col("transaction_count") > 0)


def _to_mart(aggregates: DataFrame) -> DataFrame:
    metric_columns = ("gross_premium_amount", "net_premium_amount", "transaction_count")
    return aggregates.select(
        "party_name",
        "party_type",
        format_year_month("month_start").alias("month"),
        *metric_columns,
    )


def _find_open_items(aggregates: DataFrame, closing: DataFrame) -> DataFrame:
    unmatched = reconcile(_to_mart(aggregates), closing).where(
        col("match_status") != MATCH
    )
    metric_columns = (
        "finance_gross_premium",
        "accounting_premium",
        "gross_vs_accounting_diff",
    )
    return cast_decimals_to_money(
        unmatched.select(
            *RECONCILIATION_KEY,
            *metric_columns,
            "match_status",
            parse_year_month("month").alias("month_start"),
        )
    )

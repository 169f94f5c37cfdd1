"""Contract counts, churn and active premium per product, updated from the contract change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from coverbook.functions.columns import alias_columns, sum_columns
from coverbook.functions.money import cast_decimals_to_money
from coverbook.incremental.contracts import CHANGE_ORDER, CONTRACT_KEY, usable_changes
from coverbook.operators.joins import union_all
from coverbook.sources.raw import CONTRACT_CHANGES
from coverbook.sources.store import Table, TableStore
from coverbook.streaming.live_table import LiveTable
from coverbook.streaming.state import BATCH_COLUMN, append_once, has_batch, log_versions

_METRIC_COLUMNS = ("contracts", "active", "churned", "active_monthly_premium")
_KEY = ("key_hash", *CONTRACT_KEY)
_BEFORE_FIRST_BATCH = -1


class LivePortfolio(LiveTable):
    """Portfolio metrics per product group, bootstrapped from the staged `contracts`.

    Each contract version stores its contribution to the metrics. A voided contract stays in the log as a tombstone
    that contributes zero, so an older change cannot restore it.
    """

    name = "live_open_portfolio"
    sources = (CONTRACT_CHANGES,)
    versions = Table("live_open_portfolio_log", cluster_by=("key_hash",))
    products = Table(name)

    def __init__(self, store: TableStore, contracts: DataFrame):
        super().__init__(store)
        self.contracts = contracts

    def read(self) -> DataFrame:
        return self.store.read(self.products)

    def _writers(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        if not self.store.exists(self.products):
            # Contracts in the initial snapshot have no change timestamp, so any change supersedes them.
            null_order_columns = {
                name: lit(None).cast(changes.schema[name].dataType)
                for name in CHANGE_ORDER
            }
            snapshot_by_key = _compute_contract_metrics(
                self.contracts.withColumns(null_order_columns)
            ).groupBy(*_KEY, *CHANGE_ORDER)
            initial_versions = snapshot_by_key.agg(
                *sum_columns(*_METRIC_COLUMNS), lit(1).alias("sign")
            )
            self._add(
                append_once(
                    self.store, self.versions, initial_versions, _BEFORE_FIRST_BATCH
                ),
                _BEFORE_FIRST_BATCH,
            )
        return {"products": changes.writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._add(
            log_versions(
                self.store,
                self.versions,
                _compute_contract_metrics(usable_changes(batch_df)),
                batch_id,
                _KEY,
            ),
            batch_id,
        )

    def _add(self, signed_versions: DataFrame, batch_id: int) -> None:
        if has_batch(self.store, self.products, batch_id):
            return
        existing = [self.read()] if self.store.exists(self.products) else []
        deltas = signed_versions.select(
            "product_group",
            *((col(name) * col("sign")).alias(name) for name in _METRIC_COLUMNS)
        )
        totals = (
            union_all([*existing, cast_decimals_to_money(deltas)])
            .groupBy("product_group")
            .agg(*sum_columns(*_METRIC_COLUMNS))
        )
        self.store.replace(
            self.products, totals.where(col("contracts") > 0), {BATCH_COLUMN: batch_id}
        )


def _compute_contract_metrics(contracts: DataFrame) -> DataFrame:
    has_positive_premium = coalesce(col("premium") > 0, lit(False))
    is_active = has_positive_premium & col("churned_at").isNull()
    metrics = {
        "contracts": has_positive_premium.cast("bigint"),
        "active": is_active.cast("bigint"),
        "churned": (has_positive_premium & ~is_active).cast("bigint"),
        "active_monthly_premium": when(is_active, col("premium")).otherwise(0),
    }
    keyed = contracts.withColumn("key_hash", xxhash64(*CONTRACT_KEY))
    return cast_decimals_to_money(
        keyed.select(*_KEY, *CHANGE_ORDER, *alias_columns(metrics))
    )

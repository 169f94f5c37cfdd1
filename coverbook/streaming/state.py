"""Streaming state that is stored in tables because it must never be evicted by a watermark.

A *version log* is a changelog: it records a version with `sign` 1 when it becomes current for its key, and a retraction
with `sign` -1 when it is superseded. Batches only append to it. Totals are updated by adding each batch's signed rows.

Logs are sorted by ID, so a batch reads only the pages around its own IDs. Tiered compaction merges every four batch
writes, then every four merged writes, dropping superseded versions and keeping the directory count logarithmic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from coverbook.functions.columns import named_struct
from coverbook.operators.joins import filter_by_batch_ids, union_all
from coverbook.sources.store import Table, TableStore, collect_partition_values

BATCH_COLUMN = "batch"

_COMPACTION_FACTOR = 4

CombineFn = Callable[[DataFrame], DataFrame]


def has_batch(store: TableStore, table: Table, batch_id: int) -> bool:
    """Return whether this batch was already committed to the table by a run that stopped before checkpointing it."""
    last_batch_id = store.notes(table).get(BATCH_COLUMN)
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.name} is at batch {last_batch_id}, ahead of its stream; was the stream's checkpoint lost?"
        )
    return last_batch_id == batch_id


def append_once(
    store: TableStore,
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    combine_fn: CombineFn = lambda df: df,
) -> DataFrame:
    """Append a batch idempotently and return its rows as stored. `combine_fn` reduces rows during compaction."""
    if has_batch(store, table, batch_id):
        return store.read(table).where(col(BATCH_COLUMN) == batch_id)
    if batch_id > 0 and batch_id % _COMPACTION_FACTOR == 0:
        store.compact(
            table,
            _expected_write_count(batch_id) - 1,
            lambda df: combine_fn(df).repartitionByRange(*table.cluster_by),
        )
    return store.append(
        table,
        batch_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint")),
        {BATCH_COLUMN: batch_id},
    )


def _expected_write_count(num_batches: int) -> int:
    return (
        num_batches % _COMPACTION_FACTOR
        + _expected_write_count(num_batches // _COMPACTION_FACTOR)
        if num_batches
        else 0
    )


def _drop_superseded_versions(log: DataFrame) -> DataFrame:
    versions = log.groupBy(*log.drop("sign", BATCH_COLUMN).columns)
    return versions.agg(
        F.sum("sign").cast("int").alias("sign"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    ).where(col("sign") != 0)


def log_versions(
    store: TableStore,
    log: Table,
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
) -> DataFrame:
    """Log and return the signed changes from `batch_df`. Versions are compared by their non-key columns, in order.

    The first column in `keys` must be the log's bigint sort key.
    """
    existing = (
        [filter_by_batch_ids(store.read(log), batch_df, col(keys[0]))]
        if store.exists(log)
        else []
    )
    version = struct(*(name for name in batch_df.columns if name not in keys))
    changed_versions = (
        union_all([*existing, batch_df.withColumn("sign", lit(0))])
        .groupBy(*keys)
        .agg(
            F.max(when(col("sign") != 0, version)).alias("before"),
            F.max(version).alias("after"),
        )
        .where(~col("after").eqNullSafe(col("before")))
    )
    signed_versions = array(
        named_struct(sign=lit(-1), version=col("before")),
        named_struct(sign=lit(1), version=col("after")),
    )
    changes = changed_versions.select(*keys, inline(signed_versions)).where(
        col("version").isNotNull()
    )
    return append_once(
        store,
        log,
        changes.select(*keys, "version.*", "sign"),
        batch_id,
        _drop_superseded_versions,
    )


def update_once(
    store: TableStore,
    table: Table,
    changes: DataFrame,
    batch_id: int,
    update_fn: CombineFn,
) -> None:
    """Idempotently overwrite the partitions affected by `changes`, applying `update_fn` to their existing rows."""
    if not has_batch(store, table, batch_id):
        partitions = collect_partition_values(table, changes)
        store.replace_partitions(
            table,
            update_fn(store.read(table, partitions)),
            partitions,
            {BATCH_COLUMN: batch_id},
        )

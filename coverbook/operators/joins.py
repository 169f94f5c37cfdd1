"""Joins that keep partitions balanced under heavy key skew."""

import heapq
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    log1p,
    octet_length,
    signum,
    struct,
    when,
)

from coverbook.sources.workspace import checkpoint_summary

MOST_BROADCAST_BYTES = 128 * 2**20
HOT_KEYS = 2000

# Estimated size of a narrow row in a hash table, excluding string data.
_BYTES_PER_ROW = 64

_MAX_RANGES = 32
_BUCKETS_PER_LOG_UNIT = 64


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup_df`, which has one or a few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which is not
    the case after an aggregation on the join keys. Null-safe keys always get their own shuffle, so Spark can split the
    hot key, or broadcast `lookup_df` if its runtime size is below the broadcast threshold.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def hot_key_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Run a left `lookup_join` that broadcasts the most frequent keys.

    `lookup_df` must have one row per key, with that key's frequency in `rows` in the `weight` column. The top
    `HOT_KEYS` keys are broadcast, so their rows are never shuffled and no remaining key accounts for more than a small
    share of the shuffle. Both sides are read twice and should be materialized.
    """
    hot_keys_df = broadcast(
        checkpoint_summary(lookup_df.orderBy(desc(weight)).limit(HOT_KEYS))
    )
    cold_joined_df = lookup_join(
        lookup_join(rows, hot_keys_df.select(*keys), keys, "left_anti"), lookup_df, keys
    )
    return (
        lookup_join(rows, hot_keys_df, keys, "inner")
        .unionByName(cold_joined_df)
        .drop(weight)
    )


def full_outer_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a full outer join of skewed `rows` with `lookup_df`. Null keys never match.

    Spark cannot split a hot key in a full outer join, so this uses two left joins instead. Neither filters
    `lookup_df`, so its shuffle is computed once and reused. The join keys must have the same types on both sides.
    """
    has_null_key = reduce(operator.or_, (col(key).isNull() for key in keys))
    # A single struct key lets the join reuse the partitioning of the distinct keys of `rows`.
    rows, lookup_df = (
        side_df.withColumn(
            "_key", struct(*keys, when(has_null_key, side_index).alias("_alone"))
        )
        for side_index, side_df in enumerate((rows, lookup_df))
    )
    lookup_df = lookup_df.drop(*keys)
    left_keys_df = rows.select("_key").distinct().withColumn("_paired", lit(True))
    unmatched_df = (
        lookup_df.join(left_keys_df, "_key", "left")
        .where(col("_paired").isNull())
        .select("*", "_key.*")
    )
    return union_all([rows.join(lookup_df, "_key", "left"), unmatched_df]).drop(
        "_key", "_alone", "_paired"
    )


def can_broadcast(df: DataFrame) -> bool:
    """Scan a narrow DataFrame to estimate its size and return whether it is small enough to broadcast."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    (size_bytes,) = df.agg(F.sum(sum(string_sizes, lit(_BYTES_PER_ROW)))).first()
    return (size_bytes or 0) <= MOST_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if can_broadcast(df) else df


def filter_by_batch_ids(
    stored_df: DataFrame, batch: DataFrame, row_id: Column
) -> DataFrame:
    """Return the rows of the large table `stored_df` whose bigint `row_id` occurs in `batch`.

    The scan is limited to the batch's ID ranges, which enables page skipping if the table is sorted by ID. A batch
    with a small row count is broadcast to avoid shuffling the table. A larger batch is first reduced to the IDs present
    in the table, which shuffles only IDs. Full rows are shuffled only if those IDs are still too large to broadcast.
    """
    median_id, id_count = batch.agg(
        approx_percentile(row_id, 0.5, 100), count(row_id)
    ).first()
    pruned_df = stored_df.where(
        _in_any_range(row_id, _compute_id_ranges(batch, row_id, median_id))
    ).withColumn("_id", row_id)
    ids_df = batch.select(row_id.alias("_id"))
    if id_count * _BYTES_PER_ROW > MOST_BROADCAST_BYTES:
        ids_df = checkpoint_summary(
            pruned_df.select("_id")
            .distinct()
            .join(ids_df.distinct().hint("merge"), "_id")
        )
        if not can_broadcast(ids_df):
            return lookup_join(
                pruned_df, ids_df.hint("merge"), ["_id"], "left_semi"
            ).drop("_id")
    return pruned_df.join(broadcast(ids_df), "_id", "left_semi").drop("_id")


def _compute_id_ranges(
    batch: DataFrame, row_id: Column, median_id: int | None
) -> list[tuple[int, int]]:
    """Return up to `_MAX_RANGES` ranges that cover all IDs in the batch, split at the largest gaps.

    IDs are first bucketed by their log-scaled distance from the median, which yields fewer than 6,000 buckets.
    """
    distance = row_id.cast("double") - median_id
    bucket = signum(distance) * ceil(log1p(F.abs(distance)) * _BUCKETS_PER_LOG_UNIT)
    buckets_df = (
        batch.where(row_id.isNotNull())
        .groupBy(bucket)
        .agg(F.min(row_id), F.max(row_id))
    )
    bounds = sorted(row[1:] for row in buckets_df.collect())
    split_points = heapq.nlargest(
        _MAX_RANGES - 1,
        range(1, len(bounds)),
        key=lambda i: bounds[i][0] - bounds[i - 1][1],
    )
    return [
        (bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise([0, *sorted(split_points), len(bounds)])
        if bounds
    ]


def _in_any_range(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    if len(ranges) <= 1:
        return value.between(*ranges[0]) if ranges else lit(False)
    return _in_any_range(value, ranges[: len(ranges) // 2]) | _in_any_range(
        value, ranges[len(ranges) // 2 :]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

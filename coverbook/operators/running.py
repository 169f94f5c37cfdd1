"""Window functions that scale to groups of any size: running sum and maximum, lag, lead and rank.

A standard window sorts each group in a single task. These operators split each group into ordered blocks, evaluate
the window within each block, and propagate one summary row per block across the group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    lead,
    log1p,
    signum,
    struct,
)

from coverbook.functions.money import or_zero
from coverbook.operators.joins import lookup_join

# Ranked values are bucketed into log-scale blocks, each spanning 0.4% of its magnitude, for magnitudes down to 1e-6.
_BLOCKS_PER_LOG_UNIT = 256
_MIN_STEP = 1e-6


def rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function evaluated blockwise in three steps.

    `summary` aggregates each block. `carry` computes a block's carry-over value from the other blocks' summaries.
    `finish` combines that value with a window over the row's own block to produce the result for each row.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(
    value: Column, normalize: Callable[[Column], Column] = or_zero
) -> BlockWindowFunction:
    """Sum `value` through the current row, applying `normalize` to both partial sums before adding them."""
    return BlockWindowFunction(
        F.sum(value),
        lambda summary, group_window: F.sum(summary).over(
            rows_before_current(group_window)
        ),
        lambda carry, block: normalize(carry)
        + normalize(F.sum(value).over(rows_through_current(block))),
    )


def running_max(value: Column) -> BlockWindowFunction:
    """Compute the maximum `value` up to and including the current row."""
    return BlockWindowFunction(
        F.max(value),
        lambda summary, group_window: F.max(summary).over(
            rows_before_current(group_window)
        ),
        lambda carry, block: greatest(
            carry, F.max(value).over(rows_through_current(block))
        ),
    )


def previous(value: Column) -> BlockWindowFunction:
    """Get the previous row's `value`, which must increase in sort order and may be null only in the first row."""
    return BlockWindowFunction(
        F.max(value),
        lambda summary, group_window: lag(summary).over(group_window),
        lambda carry, block: coalesce(lag(value).over(block), carry),
    )


def lead_value(value: Column) -> BlockWindowFunction:
    """Get the next row's `value`, which must increase in sort order and may be null only in the first row."""
    return BlockWindowFunction(
        F.min(value),
        lambda summary, group_window: lead(summary).over(group_window),
        lambda carry, block: coalesce(lead(value).over(block), carry),
    )


def with_window_columns(
    rows: DataFrame,
    /,
    within: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    **columns: BlockWindowFunction,
) -> DataFrame:
    """Add the window `columns`, partitioned by `within` and ordered by `block`, then `order_by`."""
    # A single struct key makes the join null-safe and lets the join and the window share a shuffle.
    keyed_df = rows.withColumn("_block", struct(*within, block.alias("_position")))
    group_window = Window.partitionBy(*(f"_block.{key}" for key in within)).orderBy(
        "_block._position"
    )
    carry_df = (
        keyed_df.groupBy("_block")
        .agg(*(window_fn.summary.alias(name) for name, window_fn in columns.items()))
        .withColumns(
            {
                name: window_fn.carry(col(name), group_window)
                for name, window_fn in columns.items()
            }
        )
    )
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    output_cols = {
        name: window_fn.finish(col(name), block_window)
        for name, window_fn in columns.items()
    }
    return (
        keyed_df.join(carry_df.hint("merge"), "_block", "left")
        .withColumns(output_cols)
        .drop("_block")
    )


def rank_descending(
    rows: DataFrame, output_col: str, value: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows in each group by descending numeric `value`, as SQL RANK does. Null values get a null rank.

    Ties are aggregated first, so even a heavily skewed value is ranked only once.
    """
    keyed_df = rows.withColumn("_value", value)
    counts_df = (
        keyed_df.where(col("_value").isNotNull())
        .groupBy(*within, "_value")
        .agg(count("*").alias("_ties"))
    )
    double_value = col("_value").cast("double")
    block = -signum(double_value).cast("int") * floor(
        log1p(F.abs(double_value) / _MIN_STEP) * _BLOCKS_PER_LOG_UNIT
    )
    cumulative_df = with_window_columns(
        counts_df, within, block, [desc("_value")], _at_least=running_sum(col("_ties"))
    )
    ranks_df = cumulative_df.select(
        *within, "_value", (col("_at_least") - col("_ties") + 1).alias(output_col)
    )
    return lookup_join(keyed_df, ranks_df, [*within, "_value"]).drop("_value")

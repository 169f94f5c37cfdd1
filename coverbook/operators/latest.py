"""Deduplication operators that select or flag the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from coverbook.functions.columns import alias_columns


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns, with nulls ranked lowest.

    The result contains the keys, the `order_by` columns and any additional `aggregates`. Partial aggregation runs
    before the shuffle, so each task emits one row per key regardless of the number of duplicates.
    """
    aggregated_df = rows.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_latest"), *alias_columns(aggregates)
    )
    return aggregated_df.select(*keys, "_latest.*", *aggregates)


def flag_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    flag_col: str,
) -> DataFrame:
    """Keep all rows and set `flag_col` on exactly one latest row per key, even among exact duplicates.

    Rows are first ranked within their input partition. Only each partition's top row enters the final per-key ranking.
    """
    descending = [desc(column) for column in order_by]
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*descending)) == 1
    )
    final_partition_id = -1
    return (
        rows.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(is_first, final_partition_id).otherwise(col("_heat")))
        .withColumn(flag_col, is_first & (col("_heat") == final_partition_id))
        .drop("_heat")
    )

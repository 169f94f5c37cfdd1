"""Helpers for compute-heavy transformations whose per-row cost far exceeds the scan cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if `df` has at most half that many. Otherwise, skip the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` so downstream filters reuse its result. Spark would otherwise inline it into each filter."""
    return explode(array(expr))

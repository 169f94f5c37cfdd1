"""As-of (point-in-time) join, which Spark does not provide natively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct

from coverbook.functions.dates import epoch_hour
from coverbook.operators.joins import lookup_join, union_all
from coverbook.operators.running import running_max, with_window_columns


def as_of_join(
    df: DataFrame,
    time_col: str,
    versions_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col` with the `order_by` columns of the key's latest version at or before `time_col`.

    The first `order_by` column is the version timestamp. To avoid a many-to-many join, rows and versions are reduced
    to one timeline of distinct timestamps per key, which is processed in parallel by hour. `df` is read twice.
    """
    timeline_keys = [*keys, time_col]
    timestamped_df = versions_df.where(col(order_by[0]).isNotNull())
    events_df = timestamped_df.select(
        *keys, col(order_by[0]).alias(time_col), struct(*order_by).alias("_version")
    )
    timeline_df = (
        union_all([df.select(*timeline_keys), events_df])
        .groupBy(*timeline_keys)
        .agg(
            F.max("_version").alias("_greatest"),
            bool_or(col("_version").isNull()).alias("_has_rows"),
        )
    )
    latest_df = with_window_columns(
        timeline_df,
        keys,
        epoch_hour(time_col),
        [time_col],
        **{output_col: running_max(col("_greatest"))}
    )
    return lookup_join(
        df,
        latest_df.where("_has_rows").select(*timeline_keys, output_col),
        timeline_keys,
    )

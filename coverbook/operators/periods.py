"""Operators on periods: rows that are valid from `first_day` to `last_day`, inclusive.

Querying periods directly avoids exploding to one row per day, which is hundreds of times more data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from coverbook.functions.columns import alias_columns, named_struct
from coverbook.functions.dates import month_sequence
from coverbook.operators.running import rows_before_current, rows_through_current


def clip_periods(
    periods: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Clip periods to a date range, dropping those entirely outside it."""
    if start:
        periods = periods.where(col("last_day") >= start)
        periods = periods.withColumn("first_day", greatest("first_day", lit(start)))
    if end:
        periods = periods.where(col("first_day") <= end)
        periods = periods.withColumn("last_day", least("last_day", lit(end)))
    return periods


def split_by_month(periods: DataFrame) -> DataFrame:
    """Split each period into one row per calendar month it overlaps, adding `month_start`."""
    monthly_df = periods.withColumn(
        "month_start", explode(month_sequence("first_day", "last_day"))
    )
    return monthly_df.withColumns(
        {
            "first_day": greatest("first_day", "month_start"),
            "last_day": least("last_day", last_day("month_start")),
        }
    )


def split_by_day(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per `calendar_date`."""
    first_epoch_day = unix_date("first_day")
    last_epoch_day = unix_date("last_day")
    daily_df = periods.withColumn(
        "calendar_date", explode(sequence(first_epoch_day, last_epoch_day))
    )
    return daily_df.withColumn("calendar_date", date_from_unix_date("calendar_date"))


def compute_daily_totals(
    monthly_df: DataFrame,
    keys: Sequence[str],
    every_day: Sequence[str] = (),
    first_day_only: Sequence[str] = (),
) -> DataFrame:
    """Compute totals per key and `calendar_date` from periods split by month, without exploding each one into days.

    `row_count` is the number of periods covering the day. `every_day` columns contribute to each day of their period,
    and `first_day_only` columns only to the first. Only the deltas at period boundaries are shuffled, and each
    partition of the running-total window has at most 31 rows.
    """
    start_event = named_struct(_day=col("first_day"), _sign=lit(1))
    end_event = named_struct(_day=date_add("last_day", 1), _sign=lit(-1))
    month_end = last_day("month_start")
    events = when(col("last_day") == month_end, array(start_event)).otherwise(
        array(start_event, end_event)
    )
    is_start = col("_sign") > 0
    deltas_df = (
        monthly_df.select(
            *keys, "month_start", *every_day, *first_day_only, inline(events)
        )
        .groupBy(*keys, "month_start", col("_day").alias("first_day"))
        .agg(
            F.sum("_sign").alias("row_count"),
            *(
                F.sum(when(is_start, col(name)).otherwise(-col(name))).alias(name)
                for name in every_day
            ),
            *(F.sum(when(is_start, col(name))).alias(name) for name in first_day_only),
        )
    )
    month_window = Window.partitionBy(*keys, "month_start").orderBy("first_day")
    intervals_df = deltas_df.withColumns(
        {
            "last_day": coalesce(
                date_sub(lead("first_day").over(month_window), 1), month_end
            ),
            **{
                name: F.sum(name).over(rows_through_current(month_window))
                for name in ("row_count", *every_day)
            },
        }
    )
    is_first_day = col("calendar_date") == col("first_day")
    return split_by_day(intervals_df.where(col("row_count") > 0)).select(
        *keys,
        "calendar_date",
        "row_count",
        *every_day,
        *(
            coalesce(when(is_first_day, col(name)), lit(0)).alias(name)
            for name in first_day_only
        ),
    )


def group_starts_with_prior_coverage(
    periods: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Group periods by key and `first_day`, adding `covered_until`, the latest `last_day` of the key's earlier periods.

    Aggregating before the window limits each window partition to one row per day, however many periods the key has.
    """
    starts_df = periods.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day"), *alias_columns(aggregates)
    )
    preceding_window = rows_before_current(
        Window.partitionBy(*keys).orderBy("first_day")
    )
    return starts_df.withColumn(
        "covered_until", F.max("last_day").over(preceding_window)
    )


def merge_contiguous_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent periods for each key (gaps and islands).

    The output column `periods` counts the merged periods. `gap_days` counts the uncovered days since the key's
    previous merged period, and is null for the first.
    """
    starts_df = group_starts_with_prior_coverage(periods, keys, periods=count("*"))
    gap_days = datediff("first_day", "covered_until") - 1
    running_window = rows_through_current(
        Window.partitionBy(*keys).orderBy("first_day")
    )
    return (
        starts_df.withColumn("gap_days", when(gap_days > 0, gap_days.cast("bigint")))
        .withColumn("_span", count("gap_days").over(running_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("periods").alias("periods"),
            F.max("gap_days").alias("gap_days"),
        )
        .drop("_span")
    )

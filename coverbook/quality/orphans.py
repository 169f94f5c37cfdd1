"""Orphan key detection. Child rows are counted per key first, so join keys are always unique."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from coverbook.operators.periods import (
    clip_periods,
    compute_daily_totals,
    split_by_month,
)
from coverbook.plans.dimensions import is_in_calendar
from coverbook.settings import CALENDAR_START, calendar_end


def find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return child keys with no parent as `key_value` with their `row_count`. Both inputs must have a single column."""
    return _count_by_key(child_keys).join(
        parent_keys.toDF("key_value").distinct(), "key_value", "left_anti"
    )


def find_dates_outside_calendar(dates: DataFrame, today: date) -> DataFrame:
    """Return the dates in a single-column DataFrame that fall outside the date dimension."""
    return _count_by_key(dates).where(~is_in_calendar(col("key_value"), today))


def find_coverage_outside_calendar(periods: DataFrame, today: date) -> DataFrame:
    """Return the coverage days that fall outside the date dimension."""
    one_day = timedelta(days=1)
    before = clip_periods(periods, end=CALENDAR_START - one_day)
    after = clip_periods(periods, start=calendar_end(today) + one_day)
    return compute_daily_totals(
        split_by_month(before.unionByName(after)), []
    ).withColumnRenamed("calendar_date", "key_value")


def _count_by_key(keys: DataFrame) -> DataFrame:
    return (
        keys.toDF("key_value")
        .dropna()
        .groupBy("key_value")
        .agg(count("*").alias("row_count"))
    )

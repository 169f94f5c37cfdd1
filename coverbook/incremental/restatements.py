"""Restatements of reported figures caused by late-arriving transactions and backdated contract changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    greatest,
    inline,
    last_day,
    lit,
    struct,
    when,
)

from coverbook.functions.columns import alias_columns, named_struct
from coverbook.functions.dates import format_year_month, utc_midnight, utc_month
from coverbook.functions.money import sum_amount_if
from coverbook.incremental.contracts import apply_changes
from coverbook.operators.joins import union_all
from coverbook.operators.periods import clip_periods
from coverbook.operators.running import rows_before_current
from coverbook.plans.cover import (
    explode_coverage_months,
    build_coverage_periods,
    earned_premium,
)
from coverbook.plans.premiums import gross_premium, net_premium
from coverbook.plans.staging import VERSION_ORDER, clean_feed, mapped_status


def find_restated_months(feed: DataFrame, grace_days: int) -> DataFrame:
    """Return the partner months whose totals have changed since the close, `grace_days` after month end."""
    measures = {"gross": gross_premium(), "net": net_premium(), "count": lit(1)}
    sums = {
        f"{snapshot}_{measure}": sum_amount_if(col(f"is_{snapshot}"), value)
        for measure, value in measures.items()
        for snapshot in ("closed", "current")
    }
    totals = (
        _get_current_and_closed_versions(feed, grace_days)
        .groupBy("charged_party", "month_start")
        .agg(*alias_columns(sums))
    )
    is_restated = greatest(
        *(col(f"closed_{measure}") != col(f"current_{measure}") for measure in measures)
    )
    return totals.where(is_restated).select(
        col("charged_party").alias("party_key"),
        format_year_month("month_start").alias("month"),
        "closed_gross",
        "current_gross",
        (col("current_gross") - col("closed_gross")).alias("gross_change"),
        "closed_net",
        "current_net",
        "closed_count",
        "current_count",
    )


def compute_restated_earnings(
    contracts: DataFrame, changes: DataFrame, today: date
) -> DataFrame:
    """Compute earned premium through `today` per product and month, before and after applying the valid `changes`."""
    snapshots = {"exported": contracts, "current": apply_changes(contracts, changes)}
    periods = union_all(
        build_coverage_periods(df, today).withColumn("side", lit(name))
        for name, df in snapshots.items()
    )
    earned = {
        f"{name}_earned": sum_amount_if(col("side") == name, earned_premium())
        for name in snapshots
    }
    totals = (
        explode_coverage_months(clip_periods(periods, end=today))
        .groupBy("product_group_key", "month_start")
        .agg(*alias_columns(earned))
    )
    return totals.select(
        col("product_group_key").alias("product_group"),
        format_year_month("month_start").alias("month"),
        *earned,
        (col("current_earned") - col("exported_earned")).alias("earned_change"),
    )


def _get_current_and_closed_versions(feed: DataFrame, grace_days: int) -> DataFrame:
    """Return transaction versions, flagging those effective now (`is_current`) or at month-end close (`is_closed`).

    The version effective at close is the highest-ranked on-time version for that id and month, unless a version for a
    later month had also arrived. This derives every close from one row per id and month, without replaying the feed.
    """
    closes_at = utc_midnight(date_add(last_day("month_start"), grace_days + 1))
    version = struct(*VERSION_ORDER)
    monthly_versions = (
        clean_feed(
            feed.where(
                col("transaction_id").isNotNull() & col("created_at").isNotNull()
            )
        )
        .withColumn("month_start", utc_month("created_at"))
        .withColumn("is_late", col("received_at") >= closes_at)
        .groupBy("transaction_id", "month_start")
        .agg(
            F.max(when(~col("is_late"), version)).alias("in_time"),
            F.max(when(col("is_late"), version)).alias("late"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    later_months_window = rows_before_current(
        Window.partitionBy("transaction_id").orderBy(desc("month_start"))
    )
    superseded_at = col("moved_on_at")
    late_supersedes = col("in_time").isNull() | (
        col("late") > col("in_time")
    ).eqNullSafe(True)

    def flag_version(col_name: str, is_closed: Column, is_top_ranked: Column) -> Column:
        return named_struct(
            version=col(col_name),
            is_closed=is_closed,
            is_current=superseded_at.isNull() & is_top_ranked,
        )

    flagged_versions = array(
        flag_version(
            "in_time",
            superseded_at.isNull() | (superseded_at >= closes_at),
            ~late_supersedes,
        ),
        flag_version("late", lit(False), late_supersedes),
    )
    return (
        monthly_versions.withColumn(
            "moved_on_at", F.min("first_received_at").over(later_months_window)
        )
        .select("month_start", inline(flagged_versions))
        .where(col("version").isNotNull())
        .select("month_start", "is_closed", "is_current", "version.*")
        .withColumn("status", mapped_status())
    )

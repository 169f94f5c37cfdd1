"""Reconciliation gap metrics: totals, ranked alerts and monthly running gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lead, lit, when

from coverbook.functions.dates import parse_year_month, format_year_month, month_start
from coverbook.functions.money import or_zero, safe_divide, total
from coverbook.operators.joins import union_all
from coverbook.operators.running import rank_descending, rows_through_current
from coverbook.plans.marts import RECONCILIATION_KEY, DIFFERENCE
from coverbook.plans.staging import stage_closing
from coverbook.sources.workspace import checkpoint_summary

GAP_COLUMN = "gross_vs_accounting_diff"


def differences(reconciliation: DataFrame) -> DataFrame:
    """Return partner months where the finance and accounting amounts are both present and differ."""
    return reconciliation.where(
        col("accounting_premium").isNotNull() & (col("match_status") == DIFFERENCE)
    )


def summary(reconciliation: DataFrame) -> DataFrame:
    """Aggregate partner months and gaps by match status and overall. Gaps are absolute, so opposite signs do not cancel."""
    metrics = {
        "cells": lit(1),
        "finance_gross_premium": col("finance_gross_premium"),
        "accounting_premium": col("accounting_premium"),
        "abs_gross_gap": F.abs(GAP_COLUMN),
        "abs_net_gap": F.abs(
            or_zero("finance_net_premium") - or_zero("accounting_premium")
        ),
    }
    totals = [total(value).alias(name) for name, value in metrics.items()]
    by_status = reconciliation.groupBy("match_status").agg(*totals)
    overall = by_status.agg(
        lit("Total").alias("match_status"),
        *(total(name).alias(name) for name in metrics)
    )
    gap_share = safe_divide(col("abs_gross_gap"), col("finance_gross_premium"))
    return by_status.unionByName(overall).withColumn("gap_share", gap_share)


def build_alerts(reconciliation: DataFrame) -> DataFrame:
    """Rank mismatched partner months by absolute gap within each month, and label which side is higher."""
    mismatches = checkpoint_summary(
        differences(reconciliation).select(
            *RECONCILIATION_KEY,
            "finance_gross_premium",
            "accounting_premium",
            GAP_COLUMN
        )
    )
    alerts = mismatches.withColumn(
        "higher_side", when(col(GAP_COLUMN) > 0, "finance").otherwise("accounting")
    )
    return rank_descending(alerts, "gap_rank", F.abs(GAP_COLUMN), within=["month"])


def compute_running_gaps(fact: DataFrame, closing: DataFrame) -> DataFrame:
    """Compute monthly and running gaps per partner key. A gap that reverses the next month is a timing difference.

    Both sides are summed in a single aggregation, so each window partition has one row per month.
    """
    finance = fact.select(
        "party_key",
        month_start("transaction_date").alias("month"),
        col("gross_premium_amount").alias("gross"),
    )
    accounting = stage_closing(closing).select(
        col("party").alias("party_key"),
        parse_year_month("month").alias("month"),
        "premium",
    )
    monthly_gaps = (
        union_all([finance, accounting])
        .dropna(subset=["party_key", "month"])
        .groupBy("party_key", "month")
        .agg(
            total("gross").alias("finance_gross"),
            total("premium").alias("accounting_premium"),
        )
        .withColumn("gap", col("finance_gross") - col("accounting_premium"))
    )
    party_window = Window.partitionBy("party_key").orderBy("month")
    gap = col("gap")
    next_gap = when(
        lead("month").over(party_window) == add_months("month", 1),
        lead(gap).over(party_window),
    )
    running_gaps = monthly_gaps.withColumns(
        {
            "running_gap": F.sum(gap).over(rows_through_current(party_window)),
            "reverses_next_month": (gap != 0) & next_gap.eqNullSafe(-gap),
        }
    )
    return running_gaps.withColumn("month", format_year_month("month"))

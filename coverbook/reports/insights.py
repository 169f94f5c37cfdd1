"""Executive reports built from stored warehouse tables. They inherit the warehouse's time zone."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, struct, when

from coverbook.functions.dates import format_year_month
from coverbook.functions.money import (
    or_zero,
    cast_decimals_to_money,
    total,
    sum_amount_if,
)
from coverbook.plans import tables
from coverbook.plans.marts import DIFFERENCE, MATCH
from coverbook.plans.staging import REFUNDED
from coverbook.reconciliation import overview
from coverbook.reports import partners
from coverbook.sources.store import Table, TableStore, layout_session_conf

MONTHLY_SUMMARY = Table("business_insights")


def write_reports(warehouse: TableStore, output: TableStore) -> DataFrame:
    """Overwrite the monthly summary and its four supporting reports, and return the summary.

    Premium by partner is year-to-date as of the warehouse's reporting date. Each table's metadata records that date
    and the time zone.
    """
    build_metadata = warehouse.notes(tables.FACT_TRANSACTIONS)
    report_metadata = {name: build_metadata[name] for name in ("today", "zone")}
    today = date.fromisoformat(build_metadata["today"])
    fact = warehouse.read(tables.FACT_TRANSACTIONS)
    reconciliation = warehouse.read(tables.MART_FINANCE_VS_ACCOUNTING)
    reports = {
        MONTHLY_SUMMARY.name: build_monthly_summary(warehouse),
        "reconciliation_summary": overview.summary(reconciliation),
        "reconciliation_alerts": overview.build_alerts(reconciliation),
        "premium_by_party": partners.premium_by_party(
            fact, today.replace(month=1, day=1), today
        ),
        "refund_rate_by_party": partners.compute_refund_rates(fact),
    }
    # Each report ends in single-task stages, so write them concurrently to keep the cores busy.
    with layout_session_conf(warehouse.spark), ThreadPoolExecutor(len(reports)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(warehouse.spark)(output.replace),
                Table(name),
                cast_decimals_to_money(df),
                report_metadata,
            )
            for name, df in reports.items()
        ]
    summary, *_ = [future.result() for future in futures]
    return summary


def build_monthly_summary(warehouse: TableStore) -> DataFrame:
    """Summarize premium, refund, reconciliation and portfolio metrics for each month with transactions or coverage."""
    fact = warehouse.read(tables.FACT_TRANSACTIONS)
    refunds = fact.groupBy("month_start").agg(
        count_if(col("status_key") == REFUNDED).alias("refund_count")
    )
    is_mismatch = col("match_status") == DIFFERENCE
    reconciliation_metrics = (
        warehouse.read(tables.MART_FINANCE_VS_ACCOUNTING)
        .groupBy("month")
        .agg(
            count_if(col("match_status") == MATCH).alias("matches"),
            count_if(is_mismatch).alias("differences"),
            sum_amount_if(is_mismatch, F.abs(overview.GAP_COLUMN)).alias("abs_gap"),
        )
    )
    coverage_metrics = (
        warehouse.read(tables.FACT_CUSTOMERS_DAILY)
        .groupBy(col("year_month").alias("month"))
        .agg(
            count_distinct("user_id").alias("active_customers"),
            total("daily_premium").alias("earned_premium"),
        )
    )
    monthly_metrics = (
        _summarize_premiums(
            warehouse.read(tables.MART_MONTHLY_PREMIUMS).dropna(subset="month")
        )
        .join(
            refunds.select(
                format_year_month("month_start").alias("month"), "refund_count"
            ),
            "month",
        )
        .join(coverage_metrics, "month", "full")
        .join(reconciliation_metrics, "month", "left")
    )

    def zero_fill(*names: str) -> list[Column]:
        return [or_zero(name).alias(name) for name in names]

    return monthly_metrics.select(
        "month",
        *zero_fill("gross_premium", "net_premium"),
        "largest_party",
        "refund_outlier",
        *zero_fill(
            "refund_count",
            "matches",
            "differences",
            "abs_gap",
            "active_customers",
            "earned_premium",
        ),
    )


def _summarize_premiums(monthly_premiums: DataFrame) -> DataFrame:
    gross = col("gross_premium_amount")
    net = col("net_premium_amount")

    def get_top_party(metric: Column) -> Column:
        is_eligible = col("party_name").isNotNull() & (gross > 0)
        return F.min(when(is_eligible, struct(-metric, "party_name")))["party_name"]

    return monthly_premiums.groupBy("month").agg(
        total(gross).alias("gross_premium"),
        total(net).alias("net_premium"),
        get_top_party(gross).alias("largest_party"),
        get_top_party(partners.refund_rate(gross - net, gross)).alias("refund_outlier"),
    )

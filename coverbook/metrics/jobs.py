"""Predefined metric reports and ad hoc queries, all computed from the shared metric definitions."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from coverbook.functions.dates import TIME_GRAINS
from coverbook.metrics.definitions import METRICS, PERIOD_AGGREGATIONS
from coverbook.metrics.export import (
    CUSTOMER_METRICS,
    EXPORTED_METRICS,
    FINANCE_METRICS,
    metric_export,
)
from coverbook.metrics.layer import MetricLayer, StoredMetrics, metrics_of
from coverbook.metrics.request import BREAKDOWN, Request
from coverbook.settings import REPORTING_DAY
from coverbook.sources.store import Table, TableStore
from coverbook.warehouse.build import built_warehouse
from coverbook.warehouse.nodes import BuildContext

METRIC_EXPORT = Table("metric_export")
CUMULATIVE_METRIC_NAME = "cumulative_acquired_premium"


def metric_query_adhoc(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metrics: Sequence[str] = tuple(metric.name for metric in METRICS),
    group_by: Sequence[str] = ("metric_time__month",),
    where: Mapping[str, Collection] | None = None,
    start: date | None = None,
    end: date | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Query the warehouse for metrics grouped by any supported dimensions. Defaults to all nine metrics by month.

    Fact and dimension tables missing from `output_dir` are built there first, as of `today`.
    """
    request = Request.of(metrics, [group_by], where, start, end)
    fact_names = [metric.fact.name for metric in request.metrics]
    store = built_warehouse(
        BuildContext(spark, input_dir, today), output_dir, fact_names
    )
    return StoredMetrics(store).query(metrics, group_by, where, start, end)


def metric_layer_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metrics: Sequence[str] = EXPORTED_METRICS,
    group_by: Sequence[str] = (),
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Export metrics in long format for BI tools, grouped by one dimension at a time.

    Defaults to every categorical dimension that the metrics support.
    """
    export_df = metric_export(metrics_of(spark, input_dir, today), metrics, group_by)
    return TableStore(spark, output_dir).replace(METRIC_EXPORT, export_df)


def metric_premium_by_party_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the finance metrics by partner type."""
    return metrics_of(spark, input_dir).query(FINANCE_METRICS, ["party_type"])


def metric_premium_by_status_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the finance metrics by status and currency, to show whether totals mix currencies."""
    return metrics_of(spark, input_dir).query(
        FINANCE_METRICS, ["status", "premium_currency"]
    )


def metric_finance_time_grains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the finance metrics by day, week, month, quarter and year."""
    return _query_all_time_grains(metrics_of(spark, input_dir), FINANCE_METRICS)


def metric_customers_by_category(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the all-time customer metrics by product category."""
    return metrics_of(spark, input_dir, today).query(
        CUSTOMER_METRICS, ["product_category"]
    )


def metric_customer_time_grains(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the customer metrics by day, week, month, quarter and year, counting each customer once per period."""
    return _query_all_time_grains(metrics_of(spark, input_dir, today), CUSTOMER_METRICS)


def metric_daily_portfolio(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the customer metrics by day, product and active flag for the portfolio dashboard."""
    daily_df = metrics_of(spark, input_dir, today).query(
        CUSTOMER_METRICS, ["day", "product_group_name", "is_active"]
    )
    return daily_df.withColumnRenamed("day", "calendar_date")


def metric_earned_premium_in_range(
    spark: SparkSession,
    input_dir: str,
    start: date = date(2025, 2, 10),
    end: date = date(2025, 8, 20),
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Return the customer metrics by product for a date range, prorating earned premium for partial months."""
    return metrics_of(spark, input_dir, today).query(
        CUSTOMER_METRICS, ["product_group_name"], start=start, end=end
    )


def metric_cumulative_acquired_daily(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the cumulative acquired premium by product category and day, with no missing dates."""
    daily_df = metrics_of(spark, input_dir, today).query(
        [CUMULATIVE_METRIC_NAME], ["product_category", "day"]
    )
    return daily_df.withColumnRenamed("day", "date_day")


def metric_cumulative_acquired_monthly(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each month's first, last and average daily value of the cumulative acquired premium."""
    column_aliases = {
        f"{CUMULATIVE_METRIC_NAME}__{agg}": f"cumulative_{agg}"
        for agg in PERIOD_AGGREGATIONS
    }
    monthly_df = metrics_of(spark, input_dir, today).query(
        list(column_aliases), ["month"]
    )
    return monthly_df.withColumnsRenamed({"month": "month_start", **column_aliases})


def metric_billed_and_earned_by_month(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return billed, earned and cumulative acquired premium by month."""
    metrics = [
        "total_gross_premium",
        "total_net_premium",
        "total_daily_premium",
        "active_customers",
        CUMULATIVE_METRIC_NAME,
    ]
    return (
        metrics_of(spark, input_dir, today)
        .query(metrics, ["month"])
        .withColumnRenamed("month", "month_start")
    )


def metric_both_facts_by_calendar(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return finance and customer metrics by month, week number and weekend flag of the shared date dimension."""
    metrics = [
        "total_gross_premium",
        "transaction_count",
        "active_customers",
        "total_daily_premium",
    ]
    return metrics_of(spark, input_dir, today).query(
        metrics, ["year_month", "week_number", "is_weekend"]
    )


def _query_all_time_grains(layer: MetricLayer, metrics: Sequence[str]) -> DataFrame:
    breakdowns_df = layer.breakdowns(metrics, [[grain] for grain in TIME_GRAINS])
    grain = lit(list(TIME_GRAINS))[col(BREAKDOWN)]
    return breakdowns_df.select(
        grain.alias("grain"), coalesce(*TIME_GRAINS).alias("period_start"), *metrics
    )

"""Jobs that return one business report each."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverbook.functions.money import cast_decimals_to_money
from coverbook.plans.inputs import (
    read_contracts,
    read_coverage_periods,
    read_transaction_fact,
    read_transactions,
)
from coverbook.reports import customers, insights, partners, portfolio
from coverbook.settings import BERLIN, CALENDAR_START, REPORTING_DAY
from coverbook.sources.store import TableStore
from coverbook.warehouse.build import built_warehouse
from coverbook.warehouse.nodes import BuildContext


def business_insights_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    zone: str = BERLIN,
) -> DataFrame:
    """Write the monthly executive summary of premium, refunds, reconciliation and portfolio, plus supporting reports.

    If `input_dir` is a built warehouse, its reporting date and time zone apply. If it holds raw tables, the job first
    builds a warehouse in `zone`.
    """
    return insights.write_reports(
        built_warehouse(BuildContext(spark, input_dir, zone=zone)),
        TableStore(spark, output_dir),
    )


def premium_by_party_report(
    spark: SparkSession,
    input_dir: str,
    start: date = date(2025, 6, 1),
    end: date = date(2025, 8, 31),
) -> DataFrame:
    """Return each partner's gross and net premium for a period, with refund count, share of gross and a grand total."""
    return cast_decimals_to_money(
        partners.premium_by_party(read_transaction_fact(spark, input_dir), start, end)
    )


def refund_rate_by_party(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each partner's refund rate, with outliers ranked first."""
    rates = cast_decimals_to_money(
        partners.compute_refund_rates(read_transaction_fact(spark, input_dir))
    )
    return rates.withColumn("refund_rate", col("refund_rate").cast(partners.RATE_TYPE))


def timezone_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare monthly gross premium per partner under Berlin and UTC month boundaries."""
    return cast_decimals_to_money(
        partners.compare_berlin_to_utc(read_transactions(spark, input_dir))
    )


def portfolio_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the portfolio's size, churn and monthly premium as a single row."""
    return cast_decimals_to_money(
        portfolio.build_snapshot(read_contracts(spark, input_dir))
    )


def churn_by_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return contract counts, monthly premium and churn per product group."""
    return cast_decimals_to_money(
        portfolio.compute_churn_by_product(read_contracts(spark, input_dir))
    )


def portfolio_monthly_movement(
    spark: SparkSession,
    input_dir: str,
    start: date = CALENDAR_START,
    end: date = REPORTING_DAY,
) -> DataFrame:
    """Return a monthly roll-forward of contracts and premium in force for each product."""
    return cast_decimals_to_money(
        portfolio.compute_monthly_movement(read_contracts(spark, input_dir), start, end)
    )


def contract_survival_curve(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Estimate the contract survival curve per product, treating open contracts as right-censored."""
    return portfolio.estimate_survival_curve(
        read_contracts(spark, input_dir, today), today
    )


def cohort_retention(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return retention rate and earned premium by monthly customer cohort and months since acquisition."""
    return cast_decimals_to_money(
        customers.retention(read_coverage_periods(spark, input_dir, today), today)
    )


def customer_coverage_spans(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Merge overlapping and adjacent contracts into spans per customer and product to avoid double-counting days."""
    return customers.merge_coverage_spans(
        read_coverage_periods(spark, input_dir, today)
    )


def customer_lifetime_premium(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each customer's contract count, covered days, and earned, acquired and in-force premium."""
    return cast_decimals_to_money(
        customers.compute_lifetime_metrics(
            read_coverage_periods(spark, input_dir, today), today
        )
    )


def product_cross_holding(
    spark: SparkSession, input_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Report which products customers hold together as of `today`, to guide cross-selling."""
    return customers.compute_cross_holding(
        read_coverage_periods(spark, input_dir, today), today
    )

"""Jobs that compute approximate metrics from sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.money import cast_decimals_to_money
from coverbook.plans.inputs import read_coverage_periods, read_transactions
from coverbook.settings import REPORTING_DAY
from coverbook.sketches.charges import estimate_charge_quantiles
from coverbook.sketches.customers import (
    estimate_active_customers,
    build_monthly_sketches,
)
from coverbook.sources.store import Table, TableStore

CUSTOMER_SKETCHES = Table("customer_sketches")


def approx_active_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Store customer sketches per month and category, then roll them up into estimates for all periods and totals."""
    sketches = build_monthly_sketches(read_coverage_periods(spark, input_dir, today))
    return estimate_active_customers(
        TableStore(spark, output_dir).replace(CUSTOMER_SKETCHES, sketches)
    )


def approx_charge_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each partner's charges, as thresholds for plausibility checks."""
    return cast_decimals_to_money(
        estimate_charge_quantiles(read_transactions(spark, input_dir))
    )

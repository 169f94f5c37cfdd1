"""Data quality reports on contract export issues and their impact on the daily fact."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, greatest, last_day, lit

from coverbook.functions.dates import format_year_month, utc_date
from coverbook.operators.periods import compute_daily_totals
from coverbook.plans.cover import earned_premium

# Matches ids that a spreadsheet auto-converted to dates.
_CORRUPTED_ID_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}\z"


def has_corrupted_id() -> Column:
    return col("user_id").rlike(_CORRUPTED_ID_PATTERN)


def customer_day_key() -> Column:
    """Return the composite key of a daily fact row, or null if any component is null."""
    separator = lit("|")
    return concat(
        "user_id",
        separator,
        "product_group_key",
        separator,
        col("calendar_date").cast("string"),
    )


def find_contract_issues(contracts: DataFrame, min_premium: Decimal) -> DataFrame:
    """Return staged contracts with a corrupted id, out-of-order dates or a premium below `min_premium`."""
    start_date = utc_date("started_at")
    issues = {
        "damaged_user_id": has_corrupted_id(),
        "starts_before_acquisition": start_date < utc_date("acquisition_date"),
        "churns_before_start": utc_date("churned_at") < start_date,
        "low_premium": col("premium") < lit(min_premium),
    }
    flags = [
        coalesce(condition, lit(False)).alias(name)
        for name, condition in issues.items()
    ]
    detail_columns = (
        "user_id",
        "product_group",
        "acquisition_date",
        "started_at",
        "churned_at",
        "premium",
    )
    return contracts.select(*detail_columns, *flags).where(greatest(*issues))


def find_duplicate_customer_days(coverage_months: DataFrame) -> DataFrame:
    """Return days on which a customer's contracts for one product overlap, which the daily fact double-counts."""
    daily_totals = compute_daily_totals(
        coverage_months, ["user_id", "product_group_key"], every_day=["daily_premium"]
    )
    return daily_totals.where(col("row_count") > 1).select(
        "user_id",
        "product_group_key",
        "calendar_date",
        customer_day_key().alias("customer_day"),
        "row_count",
        "daily_premium",
    )


def compute_proration_drift(coverage_months: DataFrame) -> DataFrame:
    """Compute the rounding drift between summed daily premiums and the monthly premium for fully covered months."""
    is_full_month = (col("first_day") == col("month_start")) & (
        col("last_day") == last_day("month_start")
    )
    drifts = coverage_months.where(is_full_month).withColumn(
        "drift", earned_premium() - col("monthly_premium")
    )
    by_month = drifts.groupBy(col("month_start").alias("year_month")).agg(
        count("*").alias("contract_months"),
        F.sum("monthly_premium").alias("monthly_premium"),
        (F.sum("monthly_premium") + F.sum("drift")).alias("prorated_premium"),
        F.sum("drift").alias("drift"),
        F.max(F.abs("drift")).alias("max_abs_drift"),
    )
    return by_month.withColumn("year_month", format_year_month("year_month"))

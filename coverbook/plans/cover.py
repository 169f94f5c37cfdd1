"""Contract coverage at three grains: full period, month and day.

A contract's daily premium is constant within a month, so the monthly grain holds the same information as the daily
grain in about 1/25 of the rows. Reports and metrics use the monthly grain; only the stored fact table needs daily rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from coverbook.functions.dates import count_days_inclusive, utc_date
from coverbook.functions.money import prorate_daily
from coverbook.operators.periods import split_by_day, split_by_month


def build_coverage_periods(contracts: DataFrame, today: date) -> DataFrame:
    """Build one period of at least a day per staged contract, from its start to its churn date or `today` if active."""
    contract_dates_df = contracts.select(
        "user_id",
        col("product_group").alias("product_group_key"),
        col("premium").alias("monthly_premium"),
        utc_date("acquisition_date").alias("acquisition_date"),
        utc_date("started_at").alias("contract_start_date"),
        utc_date("churned_at").alias("contract_end_date"),
    )
    return contract_dates_df.withColumns(
        {
            "is_active": col("contract_end_date").isNull(),
            "first_day": col("contract_start_date"),
            "last_day": greatest(
                "contract_start_date", coalesce("contract_end_date", lit(today))
            ),
        }
    )


def explode_coverage_months(periods: DataFrame) -> DataFrame:
    """Split coverage periods by month, adding the daily earned premium and the premium acquired on `first_day`."""
    return split_by_month(periods).withColumns(
        {
            "daily_premium": prorate_daily(col("monthly_premium"), "month_start"),
            "acquired_premium": _acquired_premium_on("first_day"),
        }
    )


def explode_coverage_days(monthly_df: DataFrame) -> DataFrame:
    """Explode monthly coverage into one row per contract and `calendar_date`."""
    return split_by_day(monthly_df).withColumns(
        {
            "acquired_premium": _acquired_premium_on("calendar_date"),
            "active_contract_count": lit(1).cast("bigint"),
        }
    )


def earned_premium() -> Column:
    """Return the premium earned by an `explode_coverage_months` row: the exact sum of its rounded daily premiums."""
    return col("daily_premium") * count_days_inclusive("first_day", "last_day")


def _acquired_premium_on(date_col: str) -> Column:
    """Return the acquired premium: the full monthly premium on the contract start date, otherwise 0."""
    return when(
        col(date_col) == col("contract_start_date"), col("monthly_premium")
    ).otherwise(0)

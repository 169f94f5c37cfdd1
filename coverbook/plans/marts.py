"""Data marts: monthly premiums, the finance vs. accounting reconciliation, and customer KPIs for dashboards."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, lower, when

from coverbook.functions.dates import format_year_month, month_start
from coverbook.functions.money import or_zero
from coverbook.operators.joins import (
    broadcast_if_small,
    full_outer_lookup_join,
    lookup_join,
)
from coverbook.plans.dimensions import with_party_attributes
from coverbook.plans.staging import stage_closing
from coverbook.sources.store import LOAD_TIME_COLUMN

# Match statuses for the finance vs. accounting reconciliation.
MATCH = "Match"
DIFFERENCE = "Difference"
ACCOUNTING_MISSING = "Accounting value is missing"
FINANCE_MISSING = "Finance value is missing"
MATCH_STATUSES = (MATCH, DIFFERENCE, ACCOUNTING_MISSING, FINANCE_MISSING)

MATCH_TOLERANCE = Decimal("0.01")
RECONCILIATION_KEY = ("party_name", "month")

_KPI_CALENDAR_COLUMNS = (
    "calendar_date",
    "year",
    "quarter",
    "month",
    "month_short",
    "month_start_date",
    "year_month",
    "week_number",
    "is_weekend",
    "week_start_date",
)
_KPI_PRODUCT_COLUMNS = ("product_group_key", "product_group_name", "product_category")
_KPI_MEASURES = (
    "active_contract_count",
    "daily_premium",
    "monthly_premium",
    "acquired_premium",
    "accumulated_acquired_premium",
)


def aggregate_monthly_premiums(fact: DataFrame) -> DataFrame:
    """Aggregate gross premium, net premium and transaction count by party name and month.

    Keys that share a name are combined. Pre-aggregating by key avoids deriving names and month labels per transaction.
    """
    totals_by_key = fact.groupBy(
        "party_key", month_start("transaction_date").alias("month_start")
    ).agg(
        F.sum("gross_premium_amount").alias("gross"),
        F.sum("net_premium_amount").alias("net"),
        count("*").alias("transactions"),
    )
    enriched = with_party_attributes(totals_by_key).withColumn(
        "month", format_year_month("month_start")
    )
    return enriched.groupBy("party_name", "party_type", "month").agg(
        F.round(F.sum("gross"), 2).alias("gross_premium_amount"),
        F.round(F.sum("net"), 2).alias("net_premium_amount"),
        F.sum("transactions").alias("transaction_count"),
    )


def select_accounting_totals(closing: DataFrame) -> DataFrame:
    """Stage the raw accounting close and rename its columns for reconciliation."""
    return stage_closing(closing).toDF("party_name", "month", "accounting_premium")


def is_match(difference: Column) -> Column:
    return F.abs(difference) < lit(MATCH_TOLERANCE)


def reconcile(monthly: DataFrame, closing: DataFrame) -> DataFrame:
    """Reconcile monthly premiums with the raw accounting close."""
    return compare_monthly_totals(monthly, select_accounting_totals(closing))


def compare_monthly_totals(monthly: DataFrame, accounting: DataFrame) -> DataFrame:
    """Compare monthly premiums with the output of `select_accounting_totals` using a full outer join.

    Accounting closes before refunds, so gross premium is compared. Net premium and refund impact are for reference.
    """
    finance = monthly.select(
        lower("party_name").alias("party_name"),
        "month",
        col("gross_premium_amount").alias("finance_gross_premium"),
        col("net_premium_amount").alias("finance_net_premium"),
    )
    finance_gross = col("finance_gross_premium")
    accounting_premium = col("accounting_premium")
    difference = F.round(or_zero(finance_gross) - or_zero(accounting_premium), 2)
    status = (
        when(accounting_premium.isNull(), ACCOUNTING_MISSING)
        .when(finance_gross.isNull(), FINANCE_MISSING)
        .when(is_match(difference), MATCH)
        .otherwise(DIFFERENCE)
    )
    return full_outer_lookup_join(accounting, finance, RECONCILIATION_KEY).select(
        *RECONCILIATION_KEY,
        finance_gross,
        "finance_net_premium",
        accounting_premium,
        difference.alias("gross_vs_accounting_diff"),
        F.round(or_zero(finance_gross) - or_zero("finance_net_premium"), 2).alias(
            "refund_impact"
        ),
        status.alias("match_status"),
    )


def build_customer_kpis(
    fact: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalise the daily customer fact with date and product attributes, so dashboards only need to aggregate.

    Rows outside the date dimension are kept with null date attributes, including `calendar_date`. The fact's load
    timestamp is passed through if present.
    """
    # Safe to broadcast: the date dimension has one row per day for a few decades, regardless of data volume.
    calendar = broadcast(dates.select("date_key", *_KPI_CALENDAR_COLUMNS))
    fact_with_dates = fact.drop(*_KPI_CALENDAR_COLUMNS).join(
        calendar, "date_key", "left"
    )
    products = products.select(*_KPI_PRODUCT_COLUMNS).dropna(subset="product_group_key")
    enriched = lookup_join(
        fact_with_dates, broadcast_if_small(products), ["product_group_key"]
    )
    load_time = [LOAD_TIME_COLUMN] if LOAD_TIME_COLUMN in fact.columns else []
    return enriched.select(
        "contract_start_date",
        "contract_end_date",
        *_KPI_CALENDAR_COLUMNS,
        *_KPI_PRODUCT_COLUMNS,
        "user_id",
        *_KPI_MEASURES,
        *load_time,
    )

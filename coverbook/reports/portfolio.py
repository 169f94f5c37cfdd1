"""Size, churn and movement of the contract portfolio."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    product,
    when,
)

from coverbook.functions.columns import alias_columns, named_struct
from coverbook.functions.dates import (
    format_year_month,
    month_sequence,
    utc_date,
    utc_month,
)
from coverbook.functions.money import safe_divide, total, sum_amount_if
from coverbook.operators.joins import union_all
from coverbook.operators.running import rows_through_current


def _churned_count() -> Column:
    return count("churned_at")


def _per_contract(value: Column) -> Column:
    return safe_divide(value, count("*"))


def build_snapshot(contracts: DataFrame) -> DataFrame:
    """Return the key portfolio metrics as a single row."""
    return contracts.agg(
        count("*").alias("contracts"),
        count_if("is_active").alias("active"),
        _churned_count().alias("churned"),
        _per_contract(_churned_count()).alias("churn_rate"),
        total("premium").alias("total_monthly_premium"),
        sum_amount_if(col("is_active"), col("premium")).alias("active_monthly_premium"),
        _per_contract(F.sum("premium")).alias("avg_monthly_premium"),
        F.min("premium").alias("min_monthly_premium"),
        F.max("premium").alias("max_monthly_premium"),
    )


def compute_churn_by_product(contracts: DataFrame) -> DataFrame:
    return contracts.groupBy("product_group").agg(
        count("*").alias("contracts"),
        F.sum("premium").alias("monthly_premium"),
        _per_contract(F.sum("premium")).alias("premium_per_contract"),
        _churned_count().alias("churned"),
        _per_contract(_churned_count()).alias("churn_rate"),
    )


def compute_monthly_movement(contracts: DataFrame, start: date, end: date) -> DataFrame:
    """Build a monthly roll-forward per product from `start` through `end`: opening + new - churned = closing."""
    entry_month = utc_month("started_at")
    exit_month = when(~col("is_active"), greatest(entry_month, utc_month("churned_at")))
    events = array(
        named_struct(month=entry_month, enters=lit(True)),
        named_struct(month=exit_month, enters=lit(False)),
    )
    # Bucket earlier events into the month before the report. Later events get a null month, only to retain the product.
    first_month = lit(start.replace(day=1))
    month_bucket = when(
        col("month") <= end, greatest("month", add_months(first_month, -1))
    )
    flow_aggs = {
        f"{flow}_{metric}": sum_amount_if(col("enters") == (flow == "new"), value)
        for metric, value in {"contracts": lit(1), "premium": col("premium")}.items()
        for flow in ("new", "churned")
    }
    movements = (
        contracts.select("*", inline(events))
        .groupBy("product_group", month_bucket.alias("month"))
        .agg(*alias_columns(flow_aggs))
    )
    products = movements.select("product_group").distinct()
    month_spine = products.withColumn(
        "month", explode(month_sequence(first_month, lit(end)))
    )
    by_month = union_all([movements.dropna(subset="month"), month_spine]).groupBy(
        "product_group", "month"
    )

    cumulative_window = rows_through_current(
        Window.partitionBy("product_group").orderBy("month")
    )
    roll_forward_cols = []
    for metric in ("contracts", "premium"):
        net_change = col(f"new_{metric}") - col(f"churned_{metric}")
        closing = F.sum(net_change).over(cumulative_window)
        opening = closing - net_change
        roll_forward_cols += [
            opening.alias(f"opening_{metric}"),
            f"new_{metric}",
            f"churned_{metric}",
            closing.alias(f"closing_{metric}"),
        ]
    roll_forward = by_month.agg(
        *(total(name).alias(name) for name in flow_aggs)
    ).select("product_group", "month", *roll_forward_cols)
    return roll_forward.where(col("month") >= first_month).withColumn(
        "month", format_year_month("month")
    )


def estimate_survival_curve(contracts: DataFrame, today: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per product. Contracts not churned by `today` are right-censored."""
    start_date = utc_date("started_at")
    churn_date = utc_date("churned_at")
    tenure = greatest(datediff(least(churn_date, lit(today)), start_date), lit(0)).cast(
        "bigint"
    )
    by_tenure = (
        contracts.where(start_date <= today)
        .groupBy("product_group", tenure.alias("tenure_days"))
        .agg(count("*").alias("ended"), count_if(churn_date <= today).alias("churned"))
    )
    product_window = Window.partitionBy("product_group")
    at_risk = F.sum("ended").over(
        rows_through_current(product_window.orderBy(desc("tenure_days")))
    )
    events = by_tenure.select(
        "product_group", "tenure_days", at_risk.alias("at_risk"), "churned"
    )
    survival = product(1 - col("churned") / col("at_risk")).over(
        rows_through_current(product_window.orderBy("tenure_days"))
    )
    return events.where(col("churned") > 0).withColumn("survival", survival)

"""Customer coverage and premium reports, computed from coverage periods without expanding to daily rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    months_between,
    sort_array,
)

from coverbook.functions.columns import sum_columns
from coverbook.functions.dates import (
    count_days_inclusive,
    format_year_month,
    month_sequence,
)
from coverbook.functions.money import total, sum_amount_if
from coverbook.operators.joins import lookup_join, union_all
from coverbook.operators.periods import (
    clip_periods,
    merge_contiguous_periods,
    group_starts_with_prior_coverage,
)
from coverbook.plans.cover import explode_coverage_months, earned_premium
from coverbook.sources.workspace import checkpoint_summary


def merge_coverage_spans(periods: DataFrame) -> DataFrame:
    """Merge coverage periods into contiguous spans per customer and product."""
    return merge_contiguous_periods(periods, ["user_id", "product_group_key"]).select(
        "user_id",
        col("product_group_key").alias("product_group"),
        col("first_day").alias("span_start"),
        col("last_day").alias("span_end"),
        count_days_inclusive("first_day", "last_day")
        .cast("bigint")
        .alias("covered_days"),
        col("periods").alias("contracts"),
        "gap_days",
    )


def compute_lifetime_metrics(periods: DataFrame, today: date) -> DataFrame:
    """Compute each customer's lifetime metrics through `today`. A day covered by several contracts counts once."""
    clipped_periods = clip_periods(periods, end=today)
    is_first_month = col("first_day") == col("contract_start_date")
    coverage_months = explode_coverage_months(clipped_periods).select(
        "user_id",
        col("contract_start_date").alias("first_day"),
        "last_day",
        "monthly_premium",
        "acquired_premium",
        is_first_month.alias("is_first_month"),
        earned_premium().alias("earned_premium"),
    )
    metrics_by_start = group_starts_with_prior_coverage(
        coverage_months,
        ["user_id"],
        contracts=count_if("is_first_month"),
        earned_premium=F.sum("earned_premium"),
        acquired_premium=F.sum("acquired_premium"),
        premium_in_force=sum_amount_if(
            col("last_day") == today, col("monthly_premium")
        ),
    )
    first_uncounted_day = greatest("first_day", date_add("covered_until", 1))
    customer_metrics = metrics_by_start.groupBy("user_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(
            greatest(count_days_inclusive(first_uncounted_day, "last_day"), lit(0))
        ).alias("active_days"),
        *sum_columns(
            "contracts", "earned_premium", "acquired_premium", "premium_in_force"
        ),
    )
    product_counts = clipped_periods.groupBy("user_id").agg(
        count_distinct("product_group_key").alias("product_groups")
    )
    return customer_metrics.join(product_counts, "user_id", "left").select(
        "user_id",
        "first_day",
        "last_day",
        "active_days",
        "contracts",
        "product_groups",
        "earned_premium",
        "acquired_premium",
        "premium_in_force",
    )


def retention(periods: DataFrame, today: date) -> DataFrame:
    """Compute retention and earned premium for each monthly acquisition cohort, for every month through `today`."""
    customer_months = (
        explode_coverage_months(clip_periods(periods, end=today))
        .groupBy("user_id", "month_start")
        .agg(F.sum(earned_premium()).alias("earned"))
        .withColumn("cohort", F.min("month_start").over(Window.partitionBy("user_id")))
    )
    cohort_months = customer_months.groupBy("cohort", "month_start")
    cohort_activity = checkpoint_summary(
        cohort_months.agg(count("*").alias("n"), *sum_columns("earned"))
    )
    cohorts = cohort_activity.where(col("cohort") == col("month_start"))
    month_spine = cohorts.select(
        "cohort",
        col("n").alias("size"),
        explode(month_sequence("cohort", lit(today))).alias("month_start"),
    )
    month_offset = months_between("month_start", "cohort").cast("bigint")
    return (
        union_all([cohort_activity, month_spine])
        .groupBy(
            format_year_month("cohort").alias("cohort_month"),
            month_offset.alias("month_offset"),
        )
        .agg(
            F.max("size").alias("cohort_size"),
            total("n").alias("active_customers"),
            (total("n") / F.max("size")).alias("retention"),
            total("earned").alias("earned_premium"),
        )
    )


def compute_cross_holding(periods: DataFrame, today: date) -> DataFrame:
    """Compute attach rate and lift for each ordered pair of products held by the same customer as of `today`.

    Customers are first counted per distinct basket. Pairs are generated from these few baskets, whose size is bounded
    by the product catalogue, rather than from each customer's contracts.
    """
    holdings = (
        clip_periods(periods, today, today)
        .select("user_id", "product_group_key")
        .dropna()
        .distinct()
    )
    customer_baskets = holdings.groupBy("user_id").agg(
        sort_array(collect_set("product_group_key")).alias("basket")
    )
    basket_counts = checkpoint_summary(
        customer_baskets.groupBy("basket").agg(count("*").alias("holders"))
    )
    basket_products = basket_counts.withColumn("product_a", explode("basket"))
    holder_counts = basket_products.groupBy("product_a").agg(
        F.sum("holders").alias("holders_a")
    )
    pairs = (
        basket_products.withColumn(
            "product_b", explode(array_remove("basket", col("product_a")))
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("holders").alias("holders_both"))
    )
    pair_counts = lookup_join(
        lookup_join(pairs, holder_counts, ["product_a"]),
        holder_counts.toDF("product_b", "holders_b"),
        ["product_b"],
    )
    attach_rate = col("holders_both") / col("holders_a")
    support_b = col("holders_b") / basket_counts.agg(F.sum("holders")).scalar()
    rates = [attach_rate.alias("attach_rate"), (attach_rate / support_b).alias("lift")]
    return pair_counts.select(
        "product_a", "product_b", "holders_a", "holders_both", *rates
    )

"""Approximate active customer counts from HyperLogLog sketches, which can be rolled up, unlike exact distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from coverbook.functions.columns import named_struct
from coverbook.functions.dates import month_sequence, period_start
from coverbook.plans.dimensions import with_product_attributes

# 2^14 buckets: at most 16 KB per sketch, and a standard error of 0.8%.
LG_BUCKETS = 14

ALL_CATEGORIES = "all"
GRAINS = ("month", "quarter", "year")


def build_monthly_sketches(periods: DataFrame) -> DataFrame:
    """Build one sketch of covered customers per month and product category."""
    # Hash the IDs first because the sketch skips empty strings, and an empty ID still counts as a customer.
    customers = with_product_attributes(periods).withColumn(
        "customer", xxhash64("user_id")
    )
    customer_months = customers.withColumn(
        "month_start", explode(month_sequence("first_day", "last_day"))
    )
    sketch = hll_sketch_agg("customer", LG_BUCKETS)
    return customer_months.groupBy("month_start", "product_category").agg(
        sketch.alias("sketch")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate active customers per month, quarter and year, by category and overall."""
    periods = [
        named_struct(
            grain=lit(grain), period_start=period_start(col("month_start"), grain)
        )
        for grain in GRAINS
    ]
    return (
        sketches.withColumn(
            "product_category", explode(array("product_category", lit(ALL_CATEGORIES)))
        )
        .select(inline(array(*periods)), "product_category", "sketch")
        .groupBy("grain", "period_start", "product_category")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"))
    )

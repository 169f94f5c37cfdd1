"""Select transactions to review in mismatched partner months: exact gap matches and a random audit sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, row_number, when, xxhash64

from coverbook.functions.dates import format_year_month, utc_month
from coverbook.functions.text import spaced
from coverbook.operators.joins import lookup_join
from coverbook.plans.marts import (
    RECONCILIATION_KEY,
    aggregate_monthly_premiums,
    reconcile,
)
from coverbook.plans.premiums import (
    gross_premium,
    apply_premium_rules,
    build_transaction_fact,
)
from coverbook.plans.staging import PROCESSED
from coverbook.reconciliation.overview import GAP_COLUMN, differences

# The key holds the month as a date, which is cheaper to compute per transaction than a formatted string.
PARTY_MONTH_KEY = ("party_name", "month_start")


def find_open_gaps(transactions: DataFrame, closing: DataFrame) -> DataFrame:
    """Return the distinct gaps for partner months where staged transactions differ from the raw close."""
    reconciliation = reconcile(
        aggregate_monthly_premiums(
            build_transaction_fact(apply_premium_rules(transactions))
        ),
        closing,
    )
    month = col("month").try_cast("date").alias("month_start")
    return (
        differences(reconciliation).select("party_name", month, GAP_COLUMN).distinct()
    )


def with_party_month_key(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {"party_name": spaced("charged_party"), "month_start": utc_month("created_at")}
    )


def find_single_candidates(transactions: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return every transaction that could explain a gap on its own.

    If finance is higher, accounting may have missed a processed charge of that amount. If accounting is higher, it may
    have provisionally booked a transaction with any other status. The amount is part of the join key, which avoids
    comparing every row of a large partner month with its gap.
    """
    abs_amount = F.abs("premium_amount")
    gap_effect = when(col("status") == PROCESSED, abs_amount).otherwise(-abs_amount)
    candidates = lookup_join(
        with_party_month_key(transactions).withColumn(GAP_COLUMN, gap_effect),
        gaps,
        [*PARTY_MONTH_KEY, GAP_COLUMN],
        "left_semi",
    )
    month = format_year_month("month_start").alias("month")
    return candidates.select(
        "party_name", month, GAP_COLUMN, "transaction_id", "status", "premium_amount"
    )


def draw_audit_sample(
    transactions: DataFrame, gaps: DataFrame, size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to `size` processed charges from each partner month with a gap, and add sampling weights.

    Charges are ranked by a seeded hash of their id, so the sample does not depend on row order. Each Spark task keeps
    only the top `size` rows per partner month before the shuffle.
    """
    if size < 1:
        raise ValueError("the sample size must be at least 1")
    charges = with_party_month_key(
        transactions.where(col("status") == PROCESSED)
    ).select(
        "transaction_id",
        *PARTY_MONTH_KEY,
        gross_premium().alias("gross_premium_amount")
    )
    population_counts = charges.groupBy(*PARTY_MONTH_KEY).agg(
        count("*").alias("population")
    )
    strata = population_counts.join(
        gaps.select(*PARTY_MONTH_KEY).distinct(), list(PARTY_MONTH_KEY), "left_semi"
    )
    sampling_window = Window.partitionBy(*PARTY_MONTH_KEY).orderBy(
        xxhash64(lit(seed), "transaction_id"), "transaction_id"
    )
    sampled = charges.withColumn("draw", row_number().over(sampling_window)).where(
        col("draw") <= size
    )
    weight = col("population") / least("population", lit(size))
    return (
        sampled.join(strata, list(PARTY_MONTH_KEY))
        .withColumn("month", format_year_month("month_start"))
        .select(
            "transaction_id",
            *RECONCILIATION_KEY,
            "gross_premium_amount",
            "population",
            weight.alias("weight")
        )
    )

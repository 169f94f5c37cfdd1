"""Reconcile finance and accounting totals after mapping partner names to a canonical spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from coverbook.functions.columns import sum_columns
from coverbook.functions.dates import format_year_month, month_start
from coverbook.functions.money import or_zero
from coverbook.functions.text import spaced
from coverbook.linkage.spelling import cluster_spelling_variants
from coverbook.operators.joins import broadcast_if_small, lookup_join, union_all
from coverbook.plans.marts import (
    RECONCILIATION_KEY,
    select_accounting_totals,
    compare_monthly_totals,
)
from coverbook.sources.workspace import materialize_parquet

_MEASURE_COLUMNS = ("gross_premium_amount", "net_premium_amount", "transaction_count")


def reconcile_by_canonical_name(fact: DataFrame, closing: DataFrame) -> DataFrame:
    """Compare monthly totals summed over each partner's spelling variants. Both sides treat underscores as spaces.

    Transactions are pre-aggregated by key and month, so only the aggregates are canonicalized. If accounting has
    several amounts for one spelling and month, the one closest to the finance amount for that spelling is used.
    """
    by_key = fact.withColumn("transaction_count", lit(1)).groupBy(
        "party_key", month_start("transaction_date")
    )
    finance = (
        by_key.agg(*sum_columns(*_MEASURE_COLUMNS))
        .toDF(*RECONCILIATION_KEY, *_MEASURE_COLUMNS)
        .withColumn("month", format_year_month("month"))
    )
    finance = materialize_parquet(
        _normalize_party_names(finance)
        .groupBy(*RECONCILIATION_KEY)
        .agg(*sum_columns(*_MEASURE_COLUMNS))
    )
    accounting = _normalize_party_names(select_accounting_totals(closing))

    key_counts = union_all([finance, accounting]).select(
        "party_name", or_zero("transaction_count")
    )
    clusters = cluster_spelling_variants(
        key_counts.toDF("party_key", "transaction_count")
    )
    corrections = clusters.where(col("party_key") != col("canonical_key"))
    corrections = broadcast_if_small(
        materialize_parquet(
            corrections.select(col("party_key").alias("party_name"), "canonical_key")
        )
    )

    def sum_by_canonical_name(totals: DataFrame, *measures: str) -> DataFrame:
        canonical_name = coalesce("canonical_key", "party_name").alias("party_name")
        return (
            lookup_join(totals, corrections, ["party_name"])
            .groupBy(canonical_name, "month")
            .agg(*sum_columns(*measures))
        )

    has_join_key = col("party_name").isNotNull() & col("month").isNotNull()
    accounting_totals = sum_by_canonical_name(
        _select_closest_amount(accounting.where(has_join_key), finance),
        "accounting_premium",
    )
    return compare_monthly_totals(
        sum_by_canonical_name(finance, *_MEASURE_COLUMNS),
        materialize_parquet(accounting_totals.union(accounting.where(~has_join_key))),
    )


def _normalize_party_names(totals: DataFrame) -> DataFrame:
    return totals.withColumn("party_name", spaced("party_name"))


def _select_closest_amount(accounting: DataFrame, finance: DataFrame) -> DataFrame:
    amount = col("accounting_premium")
    sort_key = struct(F.abs(amount - or_zero("gross_premium_amount")), amount)
    closest_amount = min_by(amount, when(amount.isNotNull(), sort_key)).alias(
        "accounting_premium"
    )
    return (
        lookup_join(accounting, finance, RECONCILIATION_KEY)
        .groupBy(*RECONCILIATION_KEY)
        .agg(closest_amount)
    )

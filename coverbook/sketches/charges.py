"""Approximate charge quantiles per partner. Mergeable sketches avoid sorting a partner's rows in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, percentile_approx, when

from coverbook.functions.money import MONEY
from coverbook.operators.joins import broadcast_if_small, lookup_join
from coverbook.plans.staging import PROCESSED
from coverbook.sources.workspace import checkpoint_summary

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 5_000

# The sketches store doubles, which preserve cent precision for amounts below this limit.
_DOUBLE_PRECISION_LIMIT = 10**13


def estimate_charge_quantiles(transactions: DataFrame) -> DataFrame:
    """Return the count, maximum and approximate `QUANTILES` of each partner's processed charges.

    Each quantile estimate is an actual charge amount.
    """
    charges = transactions.where(
        (col("status") == PROCESSED) & col("premium_amount").isNotNull()
    ).select(
        col("charged_party").alias("party_key"), F.abs("premium_amount").alias("amount")
    )
    estimates = percentile_approx(
        col("amount").cast("double"), list(QUANTILES.values()), ACCURACY
    )
    party_stats = checkpoint_summary(
        charges.groupBy("party_key").agg(
            count("*").alias("charges"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("amount").alias("max_amount"),
        )
    )
    is_lossless = greatest(*QUANTILES) < _DOUBLE_PRECISION_LIMIT
    lossless_df = party_stats.where(is_lossless).withColumns(
        {name: F.round(col(name).cast(MONEY), 2) for name in QUANTILES}
    )
    lossy_df = party_stats.where(~is_lossless)
    return (
        lossless_df
        if lossy_df.isEmpty()
        else lossless_df.unionByName(_resolve_exact_charges(lossy_df, charges))
    )


def _resolve_exact_charges(party_stats: DataFrame, charges: DataFrame) -> DataFrame:
    """Replace each estimate with the partner's smallest charge that equals it when cast to double."""
    amount = col("amount")
    exact_amounts = [
        F.min(when(amount.cast("double") == col(name), amount)).alias(name)
        for name in QUANTILES
    ]
    party_charges = lookup_join(
        charges, broadcast_if_small(party_stats), ["party_key"], "inner"
    )
    return party_charges.groupBy("party_key", "charges", "max_amount").agg(
        *exact_amounts
    )

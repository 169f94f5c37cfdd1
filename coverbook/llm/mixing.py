"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are measured in words. A source's sampling rate is its target divided by its size. Each document is emitted
floor(rate) times, plus once more with probability equal to the fractional part of the rate. Sampling uses a hash of the
document, so it is deterministic across reruns and task retries. Sampling variance can leave a small source, or one with
a few huge documents, far from its target, so several seeds are tried per source and the closest result is used.

Null is treated as a regular source. Null or empty text has size 0 and is sampled at its source's rate. A source with no
words or no positive weight has rate 0. Duplicate rows are each counted and get the same number of copies. Empty input
produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    try_divide,
    when,
)

from coverbook.llm.expressions import hash_uniform, word_count
from coverbook.llm.tables import (
    document_key,
    stash_passthrough_columns,
    materialize_to_parquet,
)
from coverbook.operators.joins import can_broadcast, lookup_join, hot_key_lookup_join
from coverbook.operators.running import running_sum, with_window_columns

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_FACTOR = 1.5
MAX_REPEATS = 2.0
SEED_TRIALS = 32


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, with sources sorted by code point and null last."""
    source_prefix = struct(
        col("source").isNull().alias("is_null"),
        substring("source", 1, 8).alias("start"),
    )
    sources = documents.select("source").distinct()
    ranked = with_window_columns(
        sources, [], source_prefix, ["source"], rank=running_sum(lit(1))
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def compute_sampling_rates(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET_FACTOR,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    seed_trials: int = SEED_TRIALS,
) -> DataFrame:
    """Return the `source_size`, `target` word count, sampling `rate` and sampling `seed` for each `source`.

    A total of `budget` times the corpus size is allocated in proportion to `weight`; multiple weights for a source are
    summed. Each target is capped at `max_repeats` times the source's size, and the excess is redistributed by weight.
    With a single seed trial, a document's copy count depends on the rest of the corpus only through the rate.
    """
    if budget < 0 or max_repeats <= 0 or seed_trials < 1:
        raise ValueError(
            "the budget must not be negative, and the most repeats and the seed trials must be positive"
        )
    document_sizes = materialize_to_parquet(
        documents.select(
            "source", document_key().alias("key"), word_count("text").alias("size")
        )
    )
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize_to_parquet(
        lookup_join(source_sizes, weights, ["source"]).withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    uncapped_target = col("weight") * _solve_words_per_weight(
        sources, budget, max_repeats
    )
    target = least(uncapped_target, col("source_size") * float(max_repeats))
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_repeats))
    )
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    candidate_seeds = sequence(
        lit(seed * seed_trials).cast("bigint"), lit((seed + 1) * seed_trials - 1)
    )
    trials = (
        _with_rates(document_sizes, rates)
        .withColumn("seed", explode(candidate_seeds))
        .groupBy(*rates.columns, "seed")
    )
    trial_errors = trials.agg(
        F.abs(
            F.sum(col("size") * _sample_copy_count(col("key"))) - col("target")
        ).alias("miss")
    )
    return materialize_to_parquet(
        trial_errors.groupBy(*rates.columns).agg(
            F.min(struct("miss", "seed"))["seed"].alias("seed")
        )
    )


def sample_copy_counts(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` columns, replacing any existing columns with those names."""
    df, restore_columns = stash_passthrough_columns(
        documents, "doc_id", "text", "source"
    )
    with_copy_counts = _with_rates(df, rates).withColumns(
        {"size": word_count("text"), "copies": _sample_copy_count(document_key())}
    )
    return restore_columns(with_copy_counts, "size", "source_size", "target", "copies")


def mix_corpus(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per sampled copy of each document, preserving the input columns."""
    df, restore_columns = stash_passthrough_columns(
        documents, "doc_id", "text", "source"
    )
    copies = explode(array_repeat(lit(True), col("copies")))
    return restore_columns(sample_copy_counts(df, rates).withColumn("copy", copies))


def _sample_copy_count(key: Column) -> Column:
    rate = coalesce("rate", lit(0.0))
    return (floor(rate) + (hash_uniform(col("seed"), key) < rate % 1).cast("int")).cast(
        "int"
    )


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join `rates` on source, broadcasting it if possible and otherwise shuffling only rows from small sources."""
    if can_broadcast(rates):
        return lookup_join(df, broadcast(rates), ["source"])
    return hot_key_lookup_join(
        df, rates.withColumn("words", col("source_size")), ["source"], "words"
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_repeats: float
) -> float:
    """Find the words per unit of weight by water-filling, until uncapped sources absorb the excess from capped ones."""
    max_words = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate

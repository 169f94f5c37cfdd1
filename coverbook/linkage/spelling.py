"""Cluster partner keys linked by an edit distance of 1.

A *pattern* is a key with a wildcard that either replaces a character or is inserted between two. Two distinct keys
share a pattern if and only if they differ by one substitution, insertion or deletion. Edges can therefore be built by
grouping on pattern, which avoids pairwise comparisons.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from coverbook.functions.text import surrogate_key
from coverbook.operators.components import connected_components
from coverbook.operators.costly import ensure_min_partitions
from coverbook.operators.joins import lookup_join
from coverbook.sources.workspace import materialize_parquet

# Shorter keys are often one edit apart by chance, causing false matches.
MIN_FUZZY_KEY_LENGTH = 6

# Keys are processed in chunks of this many characters, with the prefix and suffix hashed once per chunk. This avoids
# copying a very long key once per character.
_CHUNK_SIZE = 64


def cluster_spelling_variants(key_counts: DataFrame) -> DataFrame:
    """Return each `party_key` with its cluster's size and canonical key (most frequent, ties broken by smallest key).

    Each row of `key_counts` represents `transaction_count` transactions for its key.
    """
    key_totals = key_counts.groupBy("party_key").agg(
        F.sum("transaction_count").alias("transaction_count")
    )
    keys = materialize_parquet(
        key_totals.where(col("party_key") != "").withColumn(
            "node", surrogate_key("party_key")
        )
    )
    with_components = keys.join(connected_components(_links(keys)), "node", "left")
    members = with_components.withColumn("component", coalesce("component", "node"))
    clusters = members.groupBy("component").agg(
        F.min(struct(-col("transaction_count"), "party_key"))["party_key"].alias(
            "canonical_key"
        ),
        count("*").alias("cluster_size"),
    )
    clustered = lookup_join(members, clusters, ["component"])
    return clustered.select(
        "party_key", "transaction_count", "canonical_key", "cluster_size"
    )


def _links(keys: DataFrame) -> DataFrame:
    """Link each key to the minimum node of each of its patterns. The alphabet size bounds the keys per pattern."""
    patterns = _fingerprint_patterns(
        ensure_min_partitions(keys.where(length("party_key") >= MIN_FUZZY_KEY_LENGTH))
    )
    return patterns.select(
        "node",
        F.min("node").over(Window.partitionBy("pattern", "check")).alias("least"),
    )


def _fingerprint_patterns(keys: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint for every wildcard pattern of every key, split across `pattern` and `check`."""
    key = col("party_key")
    start = col("start")
    wildcard_width = col("hidden")
    wildcard_offset = col("at")
    max_position = length(key) - wildcard_width
    chunks = (
        keys.withColumn("hidden", explode(lit([0, 1])))
        .withColumn("start", explode(sequence(lit(0), max_position, lit(_CHUNK_SIZE))))
        .select(
            "node",
            "hidden",
            xxhash64(left(key, start)).alias("before"),
            substr(key, start + 1, wildcard_width + _CHUNK_SIZE).alias("piece"),
            xxhash64(substr(key, start + wildcard_width + _CHUNK_SIZE + 1)).alias(
                "after"
            ),
            least(max_position - start, lit(_CHUNK_SIZE - 1)).alias("last_at"),
        )
    )
    wildcards = chunks.withColumn("at", explode(sequence(lit(0), "last_at")))
    parts = [
        "before",
        left("piece", wildcard_offset),
        substr("piece", wildcard_offset + wildcard_width + 1),
        "after",
    ]
    return wildcards.select(
        "node",
        xxhash64(*parts).alias("pattern"),
        xxhash64(*reversed(parts)).alias("check"),
    )

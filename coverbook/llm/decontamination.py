"""Detect benchmark contamination in a corpus using a positional inverted index.

The index holds one posting per word in the corpus and can be reused across benchmarks. Each benchmark item is split
into sliding windows of words. The posting lists of a window's two rarest terms, shifted by their offsets, are
intersected first; the more frequent terms are then checked only at the resulting candidate positions.

Words are compared by 64-bit hash, ignoring punctuation and ASCII case. A null or empty text has no words, so it never
matches. Rows with a null or duplicate `doc_id` are each evaluated on their own text. An item with a null id counts
towards matched words but is omitted from `item_ids`. An empty corpus or benchmark produces no matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from coverbook.llm.expressions import ascii_lower, extract_words
from coverbook.llm.tables import document_key, materialize_to_parquet
from coverbook.operators.joins import broadcast_if_small, can_broadcast, lookup_join

WINDOW_WORDS = 10

# A window's matched words are tracked in a single bigint bitmask.
_MAX_WINDOW_WORDS = 64
_DOCUMENT_COLUMNS = ["doc_id", "doc_key"]
_MATCH_KEY = ["doc_key", "window", "start"]


def build_index(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the postings (`term`, `doc_id`, `doc_key`, `position`) of all words to a new Parquet folder.

    Each input partition becomes one index segment, sorted by term. This avoids a shuffle and spreads the posting list
    of a frequent term across all segments.
    """
    keyed = documents.select("doc_id", document_key().alias("doc_key"), "text")
    # Explode inline: with a separate words column, Spark would tokenize each text twice more to filter empty arrays.
    words = keyed.select(
        *_DOCUMENT_COLUMNS, posexplode(extract_words("text")).alias("position", "word")
    )
    postings = words.select(
        _hash_term(col("word")).alias("term"), *_DOCUMENT_COLUMNS, "position"
    )
    return materialize_to_parquet(postings.sortWithinPartitions("term"), folder)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return every window match: `doc_id`, `doc_key`, `item_id`, `first_word`, `last_word` and `is_exact`.

    An item shorter than `window_words` forms a single window. A positive `slop` also allows proximity matches: anchored
    on the window's rarest word, every other word must be within `slop` words of its expected position.
    """
    if not 0 < window_words <= _MAX_WINDOW_WORDS or slop < 0:
        raise ValueError(
            f"a window has 1 to {_MAX_WINDOW_WORDS} words, and the slop must not be negative"
        )
    windows = _build_windows(benchmark, window_words)
    terms = materialize_to_parquet(_rank_terms_by_rarity(windows, index))
    maybe_broadcast = broadcast if can_broadcast(terms) else lambda df: df
    shifts = explode(sequence(lit(-slop), lit(slop)))

    def find_window_starts(rank: Column) -> DataFrame:
        postings = index.join(maybe_broadcast(terms.where(col("rank") == rank)), "term")
        return postings.select(
            *_DOCUMENT_COLUMNS,
            "window",
            (col("position") - col("offset")).alias("start"),
        )

    second_term_starts = find_window_starts(least("length", lit(2))).withColumn(
        "shift", shifts
    )
    second_term_starts = second_term_starts.withColumn(
        "start", col("start") + col("shift")
    )
    candidates = materialize_to_parquet(
        find_window_starts(lit(1))
        .join(second_term_starts, _MATCH_KEY, "left_semi")
        .distinct()
    )

    candidate_docs = broadcast_if_small(candidates.select("doc_key").distinct())
    postings = index.join(candidate_docs, "doc_key", "left_semi").join(
        maybe_broadcast(terms.select("term")), "term", "left_semi"
    )
    expected = candidates.join(maybe_broadcast(terms), "window").withColumn(
        "shift", shifts
    )
    expected = expected.withColumn(
        "position", col("start") + col("offset") + col("shift")
    )
    occurrences = _filter_complete_matches(
        expected.join(postings, ["doc_key", "position", "term"], "left_semi")
    )
    items = broadcast_if_small(windows.select("window", "item_id").distinct())
    return lookup_join(occurrences, items, ["window"], "inner").select(
        *_DOCUMENT_COLUMNS, "item_id", "first_word", "last_word", "is_exact"
    )


def compute_contamination(
    documents: DataFrame, index: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words covered by matches) and sorted `item_ids` per row of `documents`."""
    lengths = index.groupBy(*_DOCUMENT_COLUMNS).agg(
        (F.max("position") + 1).alias("n_words")
    )
    items = matches.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hit_positions = matches.select(
        *_DOCUMENT_COLUMNS, explode(sequence("first_word", "last_word"))
    ).distinct()
    result = documents.select("doc_id", document_key().alias("doc_key"))
    for metrics in (
        lengths,
        items,
        hit_positions.groupBy(*_DOCUMENT_COLUMNS).agg(count("*").alias("n_hit")),
    ):
        result = lookup_join(result, metrics, _DOCUMENT_COLUMNS)
    counts = (
        coalesce(name, lit(0)).cast("bigint").alias(name)
        for name in ("n_words", "n_hit")
    )
    return result.select(
        "doc_id", *counts, coalesce("item_ids", array()).alias("item_ids")
    )


def _hash_term(word: Column) -> Column:
    return xxhash64(ascii_lower(word))


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each item into sliding windows of `terms`. Identical windows share the same `window` hash."""
    items = benchmark.select(
        "item_id", transform(extract_words("text"), _hash_term).alias("terms")
    )
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    window_terms = explode(
        transform(starts, lambda start: F.slice("terms", start, window_words))
    )
    return items.select("item_id", window_terms.alias("terms")).withColumn(
        "window", xxhash64("terms")
    )


def _rank_terms_by_rarity(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Return each `term` of each distinct window with its `offset` and corpus frequency `rank` (1 is the rarest)."""
    unique_windows = windows.select("window", "terms").distinct()
    terms = unique_windows.select(
        "window",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    vocabulary = terms.select("term").distinct()
    if can_broadcast(vocabulary):
        index = index.join(broadcast(vocabulary), "term", "left_semi")
    with_counts = lookup_join(terms, index.groupBy("term").count(), ["term"])
    rank_window = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return with_counts.select(
        "window",
        "length",
        "offset",
        "term",
        row_number().over(rank_window).alias("rank"),
    )


def _filter_complete_matches(term_matches: DataFrame) -> DataFrame:
    """Keep only the candidates for which every word in the window matched."""
    word_bit = expr("shiftleft(1L, offset)")
    is_exact = bit_count(bit_or(when(col("shift") == 0, word_bit))) == col("length")
    candidates = term_matches.groupBy("doc_id", *_MATCH_KEY, "length").agg(
        bit_count(bit_or(word_bit)).alias("n_found"),
        when(is_exact, col("start")).otherwise(F.min("position")).alias("first_word"),
        when(is_exact, col("start") + col("length") - 1)
        .otherwise(F.max("position"))
        .alias("last_word"),
        is_exact.alias("is_exact"),
    )
    return candidates.where(col("n_found") == col("length"))

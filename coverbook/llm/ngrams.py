"""Join the word n-grams of a corpus to hash-partitioned count tables.

The corpus is materialized once as blocks of encoded words. Each block is exploded into its distinct n-grams, which are
shuffled to the count table's buckets and joined there. The counts are then shuffled back to the block. Deduplicating
n-grams within each block avoids skew from hot keys.

Each shuffled row packs all n-grams for one block and bucket, at under six bytes each. N-grams are keyed by a 64-bit
hash, of which the bucket bits and the next 48 bits are compared; the collision rate is about one in a hundred million.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from coverbook.llm.arrays import (
    segment_offsets,
    rebatch_by_text_bytes,
    from_binary,
    decode_varints,
    mix64,
    split_words,
    to_binary,
    encode_varints,
)
from coverbook.llm.tables import WIDE_ROW_PARQUET_OPTIONS, materialize_to_parquet
from coverbook.llm.tasks import Batches, batch_task, group_task

BLOCK_BYTES = 12 * 2**20
BUCKET_NGRAMS = 2**21

_BUCKETS_PER_TASK = 4
_BLOCKS_SCHEMA = "n_words bigint, doc_ids array<bigint>, lengths binary, vocabulary binary, words binary"
_PARTIAL_COUNTS_SCHEMA = (
    "bucket int, block bigint, heads binary, tails binary, counts binary"
)
_GLOBAL_COUNTS_SCHEMA = "bucket int, block bigint, counts binary"


@dataclass(frozen=True)
class Block:
    """A batch of consecutive documents with their IDs, word counts and concatenated word hashes."""

    doc_ids: pa.Array
    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def decode(cls, row: pa.RecordBatch | pa.Table) -> "Block":
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), "<u8")
        return cls(
            row["doc_ids"][0].values,
            decode_varints(row["lengths"]),
            vocabulary[decode_varints(row["words"])],
        )

    def ngrams(self, max_order: int) -> Iterator[np.ndarray]:
        """Yield keys of the n-grams ending at each word for n = 1..`max_order` (invalid before a text's nth word)."""
        keys = self.hashes
        yield keys
        for _ in range(max_order - 1):
            keys = mix64(np.roll(keys, 1)) + self.hashes
            yield keys


# Returns a block's distinct n-gram keys and the partial count for each.
BlockCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]

# Looks up the count table's values for the keys returned by a BlockCounter.
CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class EncodedCorpus:
    """The encoded blocks of a corpus, materialized so that they are stable across task retries."""

    blocks: DataFrame
    n_blocks: int
    n_words: int

    def count_table(self, block_counter: BlockCounter) -> DataFrame:
        """Return one (`ngram`, `count`) row per distinct n-gram in the corpus."""

        @batch_task
        def count_block_ngrams(batches: Batches) -> Batches:
            for row in _iter_single_row_batches(batches):
                keys, counts = block_counter(Block.decode(row))
                yield pa.record_batch({"ngram": keys.view(np.int64), "count": counts})

        partial_counts = self.blocks.mapInArrow(
            count_block_ngrams, "ngram bigint, count bigint"
        )
        return partial_counts.groupBy("ngram").agg(F.sum("count").alias("count"))

    def join_counts(
        self,
        block_counter: BlockCounter,
        ngrams_per_word: int,
        process_block: Callable[[Block, CountLookup], pa.Table],
        schema: str,
        reference_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join each block's n-grams to `reference_counts` and call `process_block` to build its output rows.

        If `reference_counts` is None, the corpus's own counts are used and one shuffle serves both sides of the join.
        """
        max_ngrams = self.n_words * ngrams_per_word + (
            0 if reference_counts is None else reference_counts.count()
        )
        bucket_bits = (max_ngrams // BUCKET_NGRAMS).bit_length()
        use_corpus_counts = reference_counts is None

        @batch_task
        def encode_block_counts(batches: Batches) -> Batches:
            for row in _iter_single_row_batches(batches):
                keys, counts = block_counter(Block.decode(row))
                yield _encode_partial_counts(
                    row["block"][0].as_py(),
                    keys,
                    counts * use_corpus_counts,
                    bucket_bits,
                )

        @batch_task
        def encode_reference_counts(batches: Batches) -> Batches:
            for batch in batches:
                yield _encode_partial_counts(
                    None,
                    np.asarray(batch["ngram"]).view(np.uint64),
                    np.asarray(batch["count"]),
                    bucket_bits,
                )

        @group_task
        def process_cogroup(row: pa.Table, global_counts: pa.Table) -> pa.Table:
            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                counts = np.empty(len(keys), np.int64)
                counts[np.argsort(keys)] = decode_varints(
                    global_counts.sort_by("bucket")["counts"]
                )
                return counts

            return process_block(Block.decode(row), lookup_counts)

        partial_counts = self.blocks.mapInArrow(
            encode_block_counts, _PARTIAL_COUNTS_SCHEMA
        )
        if reference_counts is not None:
            partial_counts = partial_counts.union(
                reference_counts.select("ngram", "count").mapInArrow(
                    encode_reference_counts, _PARTIAL_COUNTS_SCHEMA
                )
            )
        # Scale the partition count with the corpus size to keep the work per task constant.
        buckets = partial_counts.repartition(
            max(2**bucket_bits // _BUCKETS_PER_TASK, 1), "bucket"
        ).groupBy("bucket")
        global_counts = materialize_to_parquet(
            buckets.applyInArrow(_merge_bucket_counts, _GLOBAL_COUNTS_SCHEMA),
            options=WIDE_ROW_PARQUET_OPTIONS,
        )
        blocks, global_counts = (
            df.repartition(self.n_blocks or 1, "block")
            for df in (self.blocks, global_counts)
        )
        return (
            blocks.groupBy("block")
            .cogroup(global_counts.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )


def encode(documents: DataFrame) -> EncodedCorpus:
    """Materialize `doc_id` and `text` as encoded word blocks, lowercasing A-Z and splitting on ASCII whitespace."""

    @batch_task
    def encode_blocks(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches, BLOCK_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            hashes = np.fromiter(
                map(
                    xxhash.xxh3_64_intdigest,
                    np.asarray(words.distinct.cast(pa.binary())),
                ),
                "<u8",
            )
            yield pa.record_batch(
                {
                    "n_words": [len(words.numbers)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": encode_varints(words.lengths, np.array([0, len(batch)])),
                    "vocabulary": [hashes.tobytes()],
                    "words": encode_varints(
                        words.numbers, np.array([0, len(words.numbers)])
                    ),
                }
            )

    encoded = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), "text"
    ).mapInArrow(encode_blocks, _BLOCKS_SCHEMA)
    blocks = materialize_to_parquet(
        encoded.withColumn("block", monotonically_increasing_id()),
        options=WIDE_ROW_PARQUET_OPTIONS,
    )
    return EncodedCorpus(
        blocks, *blocks.agg(count("*"), coalesce(F.sum("n_words"), lit(0))).first()
    )


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _encode_partial_counts(
    block: int | None, keys: np.ndarray, counts: np.ndarray, bucket_bits: int
) -> pa.RecordBatch:
    """Encode keys and counts as one row per bucket, sorted by key.

    The top `bucket_bits` bits of a key select its bucket. The next 16 bits (the head) increase slowly within a row and
    are delta-encoded. The following 32 bits are the tail.
    """
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    buckets, sizes = np.unique(keys >> 1 >> (63 - bucket_bits), return_counts=True)
    offsets = segment_offsets(sizes)
    heads = (keys << bucket_bits >> 48).astype(np.int64)
    deltas = np.diff(heads, prepend=0)
    deltas[offsets[:-1]] = heads[offsets[:-1]]
    return pa.record_batch(
        {
            "bucket": buckets.astype(np.int32),
            "block": pa.repeat(pa.scalar(block, pa.int64()), len(buckets)),
            "heads": encode_varints(deltas, offsets),
            "tails": to_binary((keys << bucket_bits >> 16).astype("<u4"), offsets * 4),
            "counts": encode_varints(counts[sort_order], offsets),
        }
    )


@group_task
def _merge_bucket_counts(parcels: pa.Table) -> pa.Table:
    """Sum the partial counts in one bucket and return the global counts for each block's n-grams."""
    sizes = np.asarray(pc.binary_length(parcels["tails"])) // 4
    offsets = segment_offsets(sizes)
    cumulative_deltas = segment_offsets(decode_varints(parcels["heads"]))
    heads = cumulative_deltas[1:] - np.repeat(cumulative_deltas[offsets[:-1]], sizes)
    unique_keys, key_indices = np.unique(
        heads << 32 | from_binary(parcels["tails"]).view("<u4"), return_inverse=True
    )
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, key_indices, decode_varints(parcels["counts"]))
    global_counts = parcels.select(["bucket", "block"]).append_column(
        "counts", encode_varints(totals[key_indices], offsets)
    )
    return global_counts.filter(pc.is_valid(global_counts["block"]))

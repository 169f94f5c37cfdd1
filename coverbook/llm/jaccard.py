"""Exact Jaccard self-join on word shingles, computed as a blocked product of the incidence matrix and its transpose.

Matrix rows are documents and columns are shingles, so each cell of the product is the overlap (intersection size) of
two documents. A pair matches if it meets the similarity threshold. Bounds derived from the set sizes prune the work:

* Columns with a single entry contribute to no overlap and are dropped, as are rows left with too few entries to match.
* Identical rows are deduplicated before multiplying.
* Prefix filtering: two rows can only match if they share one of their rarest columns (Xiao et al., "Efficient Similarity
  Joins for Near Duplicate Detection", 2008). A row therefore probes only the blocks that contain such a candidate.

A tile multiplies one block (the build side) by a bounded batch of its probe rows. It computes their full overlaps and
discards pairs below the minimum overlap required for their sizes.

Words are split on ASCII whitespace, with A to Z lowercased; shingles are compared by a 64-bit hash. A text shorter than
the shingle size yields one shingle. A null or empty text yields none and never matches, nor does a row with a null
`doc_id`. Rows that share a `doc_id` are treated as one document, which can match through any of its texts. Other input
columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from coverbook.llm.arrays import (
    segment_offsets,
    segment_ids,
    segment_positions,
    segment_reduce,
    mix64,
)
from coverbook.llm.ngrams import Block, CountLookup, encode
from coverbook.llm.tables import (
    WIDE_ROW_PARQUET_OPTIONS,
    outcome,
    stash_passthrough_columns,
    materialize_to_parquet,
)
from coverbook.llm.tasks import group_task
from coverbook.llm.tiles import compute_intersection_sizes, compute_spanning_edges
from coverbook.operators.components import connected_components
from coverbook.operators.joins import broadcast_if_small, lookup_join
from coverbook.session import get_shuffle_partitions

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

# A row's weight is its entry count plus a fixed overhead, so a block holds up to half a million entries or a thousand
# rows. The block weight is reduced, down to a minimum, if there would otherwise be fewer blocks than tasks.
BLOCK_WEIGHT = 2**19
_MIN_BLOCK_WEIGHT = 2**16
_ROW_WEIGHT = 2**9

_FINGERPRINT_COLUMNS = ["size", "sum", "scrambled_sum"]
_EDGES_SCHEMA = "doc_id bigint, other_id bigint"
_SET_METADATA_COLUMNS = ("row", "doc_id", "size", "copies")
_SETS_SCHEMA = """doc_id bigint, size bigint, sum bigint, scrambled_sum bigint,
    family bigint, n_entries bigint, n_probing bigint, n_indexed bigint, columns array<bigint>"""


class JaccardJoin:
    """Jaccard self-join over a corpus, backed by an incidence matrix materialized in the shared directory."""

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = SIMILARITY_THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        describe_sets = partial(_describe_sets, shingle_words, self._threshold)

        def build_sets_with_row_ids() -> DataFrame:
            sets = encode(documents).join_counts(
                partial(_count_shingles, shingle_words), 1, describe_sets, _SETS_SCHEMA
            )
            return sets.withColumn("row", monotonically_increasing_id())

        self._sets = outcome(
            documents.sparkSession, build_sets_with_row_ids, WIDE_ROW_PARQUET_OPTIONS
        )
        self._classes = materialize_to_parquet(_deduplicate_sets(self._sets))
        total_weight = self._classes.agg(F.sum("weight")).first()[0] or 1
        self._block_weight = min(
            max(
                total_weight // get_shuffle_partitions(documents.sparkSession),
                _MIN_BLOCK_WEIGHT,
            ),
            BLOCK_WEIGHT,
        )
        block_assignments = _assign_blocks(
            self._classes, self._block_weight, ceil(total_weight / self._block_weight)
        )
        set_columns = self._sets.where(col("n_entries") > 0).select(
            "row", "n_probing", "n_indexed", "columns"
        )
        self._matrix = materialize_to_parquet(
            set_columns.join(block_assignments, "row"), options=WIDE_ROW_PARQUET_OPTIONS
        )

    def members(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `representative` (the minimum id with the same shingle set) per input row."""
        return self._members(self._classes)

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: `doc_id`, the larger `other_id`, `overlap` and `similarity`.

        The output is quadratic in the size of a near-duplicate cluster; `components` does not need these pairs.
        """
        schema = f"{_EDGES_SCHEMA}, overlap bigint, similarity double"
        return self._multiply(self._all_visits(), _compute_tile_pairs, schema)

    def link_counts(self) -> DataFrame:
        """Return the output of `components` plus `n_links`, the number of other matching rows, including duplicates.

        Tiles count their matches instead of emitting them. No probe can be skipped, however, so the computation is
        quadratic in the size of a near-duplicate cluster. Exact duplicates are still processed as one row.
        """
        tile_results = materialize_to_parquet(
            self._multiply(
                self._all_visits(),
                _compute_tile_counts,
                f"{_EDGES_SCHEMA}, row bigint, partners bigint",
            )
        )
        neighbor_counts = (
            tile_results.dropna(subset="row")
            .groupBy("row")
            .agg(F.sum("partners").alias("partners"))
        )
        degree = coalesce("partners", lit(0)) + col("copies") - 1
        members = self._members(
            self._classes.join(neighbor_counts, "row", "left").withColumn(
                "links", degree
            ),
            "links",
        )
        components = connected_components(
            tile_results.select("doc_id", "other_id").dropna()
        )
        n_links = coalesce(when(col("doc_id").isNotNull(), col("links")), lit(0))
        return _with_component(members, components, "representative").select(
            "doc_id",
            "n_shingles",
            col("component").alias("component_id"),
            n_links.alias("n_links"),
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in the connected component) per input row.

        In the first pass, each row probes only the first and last block of each of its prefix columns, which is enough
        to connect most of a large near-duplicate cluster. The second pass skips probes between rows that are already
        connected, so the cost of such a cluster is linear in its size.
        """
        entries = self._entries()
        boundary_blocks = array(F.min("block"), F.max("block")).alias("ends")
        column_stats = (
            entries.where("is_indexed")
            .groupBy("column")
            .agg(boundary_blocks, count("*").alias("rows"), *_size_range())
        )
        has_other_rows = col("rows") > col("is_indexed").cast("int")
        candidates = materialize_to_parquet(
            lookup_join(entries, column_stats, ["column"], "inner").where(
                has_other_rows
            )
        )
        initial_probes = candidates.where(self._may_link()).withColumn(
            "block", explode("ends")
        )
        components = connected_components(self._links(initial_probes))
        is_skipped = col("is_indexed") & ~array_contains("ends", col("block"))
        if not candidates.where(is_skipped).isEmpty():
            labeled_candidates = materialize_to_parquet(
                _with_component(
                    candidates.withColumn("passed_over", is_skipped),
                    components,
                    "doc_id",
                )
            )
            edges = self._links(
                _get_pending_probes(labeled_candidates).where(self._may_link())
            )
            components = connected_components(components.union(edges))
        return _with_component(self.members(), components, "representative").select(
            "doc_id", "n_shingles", col("component").alias("component_id")
        )

    def _members(self, distinct_sets: DataFrame, *extra_columns: str) -> DataFrame:
        distinct_sets = distinct_sets.select(
            *_FINGERPRINT_COLUMNS, col("doc_id").alias("least"), *extra_columns
        )
        representative = when(col("doc_id").isNotNull(), coalesce("least", "doc_id"))
        return lookup_join(self._sets, distinct_sets, _FINGERPRINT_COLUMNS).select(
            "doc_id",
            col("size").alias("n_shingles"),
            representative.alias("representative"),
            *extra_columns,
        )

    def _all_visits(self) -> DataFrame:
        entries = self._entries()
        inverted_index = (
            entries.where("is_indexed").groupBy("column", "block").agg(*_size_range())
        )
        return lookup_join(
            entries.drop("block"), inverted_index, ["column"], "inner"
        ).where(self._may_link())

    def _entries(self) -> DataFrame:
        """Explode the prefix each row uses to probe for smaller sets. Larger sets find it by its `is_indexed` entries."""
        prefix = posexplode(F.slice("columns", 1, col("n_probing"))).alias(
            "place", "column"
        )
        entries = self._matrix.select(
            "row", "doc_id", "size", "weight", "block", "n_indexed", prefix
        )
        return entries.withColumn("is_indexed", col("place") < col("n_indexed")).drop(
            "place", "n_indexed"
        )

    def _may_link(self) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (col("smallest") <= col("size")) & (
            col("largest") * denominator >= col("size") * numerator
        )

    def _links(self, probes: DataFrame) -> DataFrame:
        return self._multiply(probes, _compute_tile_edges, _EDGES_SCHEMA)

    def _multiply(
        self, probes: DataFrame, tile: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Multiply each `block` by the rows that probe it. Hot blocks are replicated to one tile per probe batch."""
        probes = materialize_to_parquet(
            probes.select("row", "weight", "block").distinct()
        )
        batch_counts = probes.groupBy("block").agg(
            F.ceil(F.sum("weight") / self._block_weight).alias("batches")
        )
        probe_rows = lookup_join(probes, batch_counts, ["block"]).withColumn(
            "batch", pmod(xxhash64("row", "block"), "batches")
        )
        build_rows = lookup_join(
            self._matrix.select("row", "block"), batch_counts, ["block"], "inner"
        )
        build_rows = build_rows.withColumn(
            "batch", explode(sequence(lit(0), col("batches") - 1))
        )
        # A row that probes its own block is shuffled to that tile only once.
        both_sides = probe_rows.withColumn("visits", lit(True)).unionByName(
            build_rows.withColumn("visits", lit(False)), allowMissingColumns=True
        )
        tile_assignments = both_sides.groupBy("row", "block", "batch").agg(
            bool_or("visits").alias("is_visitor"),
            bool_or(~col("visits")).alias("is_resident"),
        )
        tile_rows = self._matrix.select(*_SET_METADATA_COLUMNS, "columns").join(
            tile_assignments, "row"
        )
        threshold = self._threshold
        return tile_rows.groupBy("block", "batch").applyInArrow(
            group_task(lambda rows: tile(threshold, rows)), schema
        )


def deduplicate_by_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the document with the minimum id in each component, plus all rows with a null id.

    If several rows share that id, the one that sorts first by the other columns is kept. Only those rows' texts go
    through the aggregation.
    """
    rows, restore_columns = stash_passthrough_columns(documents, "doc_id")
    id_counts = (
        components.where(col("doc_id").isNotNull())
        .groupBy("doc_id", "component_id")
        .count()
    )
    id_counts = id_counts.withColumn("is_least", col("doc_id") == col("component_id"))
    duplicate_ids = materialize_to_parquet(
        id_counts.where(~col("is_least") | (col("count") > 1)).select(
            "doc_id", "is_least"
        )
    )
    unique_rows = lookup_join(
        rows, broadcast_if_small(duplicate_ids), ["doc_id"], "left_anti"
    )
    tied_rows = lookup_join(
        rows,
        broadcast_if_small(duplicate_ids.where("is_least")),
        ["doc_id"],
        "left_semi",
    )
    row_struct = struct(*rows.columns)
    deduplicated_rows = (
        tied_rows.groupBy("doc_id")
        .agg(min_by(row_struct, to_json(row_struct)).alias("row"))
        .select("row.*")
    )
    return restore_columns(unique_rows.union(deduplicated_rows))


def _size_range() -> list[Column]:
    return [F.min("size").alias("smallest"), F.max("size").alias("largest")]


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one row per distinct set that can match, with its count (`copies`) and minimum `doc_id` and `row`."""
    eligible_sets = sets.where((col("n_entries") > 0) & col("doc_id").isNotNull())
    weight = (col("n_entries") + _ROW_WEIGHT).alias("weight")
    min_ids = (F.min(name).alias(name) for name in ("doc_id", "row"))
    return eligible_sets.groupBy(*_FINGERPRINT_COLUMNS, "family", weight).agg(
        *min_ids, count("*").alias("copies")
    )


def _assign_blocks(
    distinct_sets: DataFrame, block_weight: int, block_count: int
) -> DataFrame:
    """Assign each row a `block` by hashing its `family` key, salting keys whose rows exceed the block weight."""
    salt_counts = distinct_sets.groupBy("family").agg(
        F.ceil(F.sum("weight") / block_weight).alias("salts")
    )
    block = pmod(xxhash64("family"), block_count) + pmod(xxhash64("sum"), "salts")
    salted_sets = lookup_join(distinct_sets, salt_counts, ["family"])
    return salted_sets.select(
        *_SET_METADATA_COLUMNS, "weight", (block % block_count).alias("block")
    )


def _with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    component_lookup = broadcast_if_small(components.withColumnRenamed("node", node))
    return lookup_join(rows, component_lookup, [node]).withColumn(
        "component", coalesce("component", node)
    )


def _get_pending_probes(entries: DataFrame) -> DataFrame:
    """Return the probes of skipped (`passed_over`) blocks, excluding those within a column's most frequent component."""
    component_counts = (
        entries.where("passed_over").groupBy("column", "component").count()
    )
    main_components = component_counts.groupBy("column").agg(
        F.max(struct("count", "component"))["component"].alias("main")
    )
    entries = lookup_join(entries, main_components, ["column"], "inner").withColumn(
        "is_main", col("component") == col("main")
    )
    skipped_blocks = entries.where("passed_over").groupBy("column", "block")
    is_main_values = array_distinct(array(lit(False), bool_or(~col("is_main")))).alias(
        "wanted"
    )
    target_blocks = skipped_blocks.agg(is_main_values, *_size_range()).withColumn(
        "is_main", explode("wanted")
    )
    return lookup_join(
        entries.select("row", "size", "weight", "column", "is_main"),
        target_blocks,
        ["column", "is_main"],
        "inner",
    )


def _build_incidence_matrix(
    shingle_words: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, and the document index and shingle index of each matrix entry."""
    doc_indices = segment_ids(block.lengths)
    word_positions = segment_positions(block.lengths) + 1
    widths = np.minimum(block.lengths, shingle_words)[doc_indices]
    shingle_hashes = np.zeros_like(block.hashes)
    for width, ngrams in enumerate(block.ngrams(shingle_words), start=1):
        np.copyto(shingle_hashes, ngrams, where=widths == width)
    shingles, shingle_indices = np.unique(
        shingle_hashes[word_positions >= widths], return_inverse=True
    )
    cells = np.sort(doc_indices[word_positions >= widths] << 32 | shingle_indices)
    cells = cells[np.diff(cells, prepend=-1) > 0]
    return shingles, cells >> 32, cells & 0xFFFFFFFF


def _count_shingles(shingle_words: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, columns = _build_incidence_matrix(shingle_words, block)
    return shingles, np.bincount(columns)


def _describe_sets(
    shingle_words: int, threshold: Fraction, block: Block, counts_of: CountLookup
) -> pa.Table:
    """Compute the size and fingerprint of each document's shingle set.

    If a document shares enough shingles to match, `columns` lists them, rarest first. Its `family` is a blocking key
    that near-duplicates are likely to share: the minimum hash in the more frequent half of its columns.
    """
    shingles, rows, columns = _build_incidence_matrix(shingle_words, block)
    frequencies = counts_of(shingles)[columns]
    shingle_hashes = shingles[columns]
    sizes = np.bincount(rows, minlength=len(block.lengths))
    fingerprint = [
        segment_reduce(values, sizes).view(np.int64)
        for values in (shingle_hashes, mix64(shingle_hashes))
    ]

    # Minimum overlap required to match any set, and to match a set of equal or larger size.
    min_overlap, min_overlap_with_larger = (
        _at_least(sizes, ratio)
        for ratio in (threshold, 2 * threshold / (1 + threshold))
    )
    shared_counts = np.bincount(rows[frequencies > 1], minlength=len(sizes))
    entry_counts = np.where(shared_counts >= min_overlap, shared_counts, 0)
    retained_indices = np.flatnonzero((frequencies > 1) & (entry_counts > 0)[rows])
    sorted_hashes = shingle_hashes[
        retained_indices[
            np.lexsort((frequencies[retained_indices], rows[retained_indices]))
        ]
    ].view(np.int64)
    in_frequent_half = segment_positions(entry_counts) >= np.repeat(
        entry_counts // 2, entry_counts
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            **dict(zip(_FINGERPRINT_COLUMNS, [sizes, *fingerprint])),
            "family": segment_reduce(
                sorted_hashes[in_frequent_half],
                entry_counts - entry_counts // 2,
                np.minimum,
            ),
            "n_entries": entry_counts,
            "n_probing": entry_counts - min_overlap + 1,
            "n_indexed": entry_counts - min_overlap_with_larger + 1,
            "columns": pa.ListArray.from_arrays(
                segment_offsets(entry_counts), sorted_hashes
            ),
        }
    )


def _at_least(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _find_similar_pairs(
    threshold: Fraction, tile: pa.Table
) -> tuple[dict, dict, np.ndarray]:
    """Return the probe and build sides of a tile's matching pairs, each as a dict of arrays, and their overlaps."""
    probe_rows = tile.filter(tile["is_visitor"])
    build_rows = tile.filter(tile["is_resident"])
    overlaps = compute_intersection_sizes(probe_rows["columns"], build_rows["columns"])
    size_sums = np.add.outer(
        np.asarray(probe_rows["size"]), np.asarray(build_rows["size"])
    )
    match_indices = np.nonzero(
        overlaps >= _at_least(size_sums, threshold / (1 + threshold))
    )
    probe_side, build_side = (
        {name: np.asarray(side[name])[indices] for name in _SET_METADATA_COLUMNS}
        for side, indices in zip((probe_rows, build_rows), match_indices)
    )
    return probe_side, build_side, overlaps[match_indices]


def _is_probe_larger(probe_side: dict, build_side: dict) -> np.ndarray:
    """Flag pairs whose probe set is larger, breaking ties by row id. This holds exactly once per matching pair."""
    is_same_size = probe_side["size"] == build_side["size"]
    return np.where(
        is_same_size,
        probe_side["row"] > build_side["row"],
        probe_side["size"] > build_side["size"],
    )


def _build_spanning_forest(probe_side: dict, build_side: dict) -> pa.Table:
    return pa.table(
        list(compute_spanning_edges(probe_side["doc_id"], build_side["doc_id"])),
        names=["doc_id", "other_id"],
    )


def _compute_tile_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    probe_side, build_side, _ = _find_similar_pairs(threshold, tile)
    return _build_spanning_forest(probe_side, build_side)


def _compute_tile_counts(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return the same edges as `_compute_tile_edges`, followed by each matched `row` and its neighbor count.

    The count, `partners`, is the sum of `copies` over the sets that the row matches.
    """
    probe_side, build_side, _ = _find_similar_pairs(threshold, tile)
    is_canonical = _is_probe_larger(probe_side, build_side)
    row_ids, row_indices = np.unique(
        np.concatenate(
            [probe_side["row"][is_canonical], build_side["row"][is_canonical]]
        ),
        return_inverse=True,
    )
    neighbor_counts = np.bincount(
        row_indices,
        np.concatenate(
            [build_side["copies"][is_canonical], probe_side["copies"][is_canonical]]
        ),
    )
    counts = pa.table({"row": row_ids, "partners": neighbor_counts.astype(np.int64)})
    return pa.concat_tables(
        [_build_spanning_forest(probe_side, build_side), counts],
        promote_options="default",
    )


def _compute_tile_pairs(threshold: Fraction, tile: pa.Table) -> pa.Table:
    probe_side, build_side, overlaps = _find_similar_pairs(threshold, tile)
    ids = np.stack([probe_side["doc_id"], build_side["doc_id"]])
    similarity = overlaps / (probe_side["size"] + build_side["size"] - overlaps)
    pairs = {
        "doc_id": ids.min(axis=0),
        "other_id": ids.max(axis=0),
        "overlap": overlaps,
        "similarity": similarity,
    }
    return pa.table(pairs).filter(
        _is_probe_larger(probe_side, build_side) & (ids[0] != ids[1])
    )

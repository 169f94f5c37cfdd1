"""Hash sharding over a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small versioned map assigns slots to shards so that shards are
roughly equal in bytes. Rebalancing updates the map and moves whole slots; records in other slots are unaffected.

A record's size is the UTF-8 byte length of its `text` plus 1, so null or empty text has size 1. Null is treated like
any other key. Duplicate rows are preserved and spaced apart. For empty input, slots are split evenly across shards.
"""

import heapq
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from coverbook.llm.expressions import collection_literal, null_to_empty
from coverbook.llm.tables import (
    document_key,
    stash_passthrough_columns,
    materialize_to_parquet,
)
from coverbook.operators.joins import broadcast_if_small, lookup_join
from coverbook.operators.running import (
    rows_through_current,
    running_sum,
    with_window_columns,
)
from coverbook.sources.files import FileSystem

SHARD_COUNT = 16
SLOT_COUNT = 4096

_SLOTS_PER_SHARD = 64
_UNASSIGNED = -1
_MAX_UNSALTED_DUPLICATES = 100
_SHARD_RANGE_KEY = ["shard", "_stretch"]
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map. `shards[slot]` is a slot's shard, and `key` is the column hashed to choose a slot.

    Records with the same key share a shard, unless their slot alone exceeds the target shard size. Such skewed slots
    are listed in `scattered`, and their records are redistributed across all slots by row hash.
    """

    version: int
    key: str
    shard_count: int
    shards: list[int]
    scattered: list[int]

    def slot(self, row_hash: Column) -> Column:
        key_slot = pmod(xxhash64(col(self.key).cast("string")), len(self.shards))
        return (
            when(key_slot.isin(self.scattered), pmod(row_hash, len(self.shards)))
            .otherwise(key_slot)
            .cast("int")
        )


class SlotMapStore:
    """Stores one file per slot map version. Versions are written atomically and are immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark, folder)

    def versions(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._files.names(".")]

    def save(self, slot_map: SlotMap) -> None:
        self._files.create_text(
            f"{slot_map.version:08}.json", json.dumps(asdict(slot_map))
        )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        return SlotMap(
            **json.loads(
                self._files.read_text(f"{version or max(self.versions()):08}.json")
            )
        )

    def advance(
        self, records: DataFrame, shard_count: int, key: str = "doc_id"
    ) -> SlotMap:
        """Save and return the next version: rebalance the latest map, or create one on `key` if none exists."""
        if self.versions():
            slot_map = rebalance_slot_map(self.load(), records, shard_count)
        else:
            slot_map = create_slot_map(
                records,
                shard_count,
                key,
                max(SLOT_COUNT, shard_count * _SLOTS_PER_SHARD),
            )
        self.save(slot_map)
        return slot_map


def create_slot_map(
    records: DataFrame,
    shard_count: int,
    key: str = "doc_id",
    slot_count: int = SLOT_COUNT,
) -> SlotMap:
    """Create version 1 of a slot map. The slot count cannot change later, so allow dozens of slots per future shard."""
    return rebalance_slot_map(
        SlotMap(0, key, shard_count, [_UNASSIGNED] * slot_count, []),
        records,
        shard_count,
    )


def rebalance_slot_map(
    slot_map: SlotMap, records: DataFrame, shard_count: int
) -> SlotMap:
    """Return the next slot map version, balanced for the current `records` and a possibly different shard count."""
    if not 0 < shard_count <= len(slot_map.shards):
        raise ValueError(
            f"the number of shards must be from 1 to the number of slots, {len(slot_map.shards)}"
        )
    sizes = _collect_slot_sizes(records, slot_map)
    target_size = sum(sizes) / shard_count
    if skewed_slots := {
        slot for slot, size in enumerate(sizes) if size > target_size
    }.difference(slot_map.scattered):
        slot_map = replace(
            slot_map, scattered=sorted(skewed_slots.union(slot_map.scattered))
        )
        sizes = _collect_slot_sizes(records, slot_map)
    shards = _balance_slots(slot_map.shards, sizes, shard_count)
    return replace(
        slot_map, version=slot_map.version + 1, shard_count=shard_count, shards=shards
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `size`, `virtual_slot`, `shard` and `position`, replacing any existing columns with those names.

    Positions are contiguous from 0 within each shard, in a deterministic pseudo-random order. Each shard is ranked in
    as many buckets as there are slots, so no single task processes a whole shard or a hot key. Duplicate rows, such as
    those from data mixing, are spread across their shard so that they are not seen consecutively during training.
    """
    df, restore_columns = stash_passthrough_columns(
        records, "doc_id", "text", slot_map.key.lower()
    )
    assigned_df = _assign_slots(df, slot_map).withColumns(
        {"_size": _size(), "_order": xxhash64("_identity")}
    )
    shard = collection_literal(slot_map.shards, "array<int>")[col("virtual_slot")]
    assigned_df = assigned_df.withColumns(
        {"shard": shard, "_stretch": pmod("_order", len(slot_map.shards))}
    )

    bucket_counts = materialize_to_parquet(
        assigned_df.groupBy(*_SHARD_RANGE_KEY).count()
    )
    offset = F.sum("count").over(
        rows_through_current(Window.partitionBy("shard").orderBy("_stretch"))
    ) - col("count")
    offsets = bucket_counts.select(*_SHARD_RANGE_KEY, offset.alias("_before"))
    bucket_rank = F.count("*").over(
        rows_through_current(
            Window.partitionBy(*_SHARD_RANGE_KEY).orderBy("_order", "doc_id")
        )
    )
    # The window already partitions and sorts the rows as a sort-merge join requires.
    ranked_df = assigned_df.withColumn("_within", bucket_rank - 1).join(
        offsets.hint("merge"), _SHARD_RANGE_KEY, "left"
    )

    shard_lengths = _collect_totals(
        bucket_counts, "shard", col("count"), slot_map.shard_count
    )
    added_cols = {
        "size": col("_size"),
        "position": _permute_rank(col("_before") + col("_within"), shard_lengths),
    }
    return restore_columns(
        ranked_df.withColumns(added_cols), "size", "virtual_slot", "shard", "position"
    )


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write a new Parquet directory partitioned by shard, each file holding a sorted, contiguous range of positions."""
    sorted_df = assigned_df.repartitionByRange(
        "shard", "position"
    ).sortWithinPartitions("shard", "position")
    sorted_df.write.partitionBy("shard").parquet(folder)


def _size() -> Column:
    return octet_length(null_to_empty("text")).cast("bigint") + 1


def _assign_slots(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `_identity` (a hash of the row's id and text) and `virtual_slot`."""
    df = df.withColumn("_identity", document_key())
    if slot_map.scattered:
        df = _salt_duplicates(df)
    return df.withColumn("virtual_slot", slot_map.slot(col("_identity")))


def _salt_duplicates(df: DataFrame) -> DataFrame:
    """Salt `_identity` for heavily duplicated rows. Copies are numbered per partition rather than in a single task."""
    counts = df.groupBy("_identity").count()
    hot_keys = broadcast_if_small(
        materialize_to_parquet(
            counts.where(col("count") > _MAX_UNSALTED_DUPLICATES).drop("count")
        )
    )
    if hot_keys.isEmpty():
        return df
    duplicates = materialize_to_parquet(
        lookup_join(df, hot_keys, ["_identity"], "left_semi").withColumn(
            "_split", spark_partition_id()
        )
    )
    numbered_df = with_window_columns(
        duplicates,
        ["_identity"],
        col("_split"),
        ["doc_id"],
        _repeat=running_sum(lit(1)),
    )
    salted_df = numbered_df.withColumn(
        "_identity", xxhash64("_identity", "_repeat")
    ).drop("_split", "_repeat")
    return lookup_join(df, hot_keys, ["_identity"], "left_anti").unionByName(salted_df)


def _collect_slot_sizes(records: DataFrame, slot_map: SlotMap) -> list[int]:
    df = _assign_slots(
        records.select(*sorted({"doc_id", "text", slot_map.key.lower()})), slot_map
    )
    return _collect_totals(df, "virtual_slot", _size(), len(slot_map.shards))


def _collect_totals(
    df: DataFrame, index_col: str, value: Column, length: int
) -> list[int]:
    """Sum `value` by the slot or shard index in `index_col`. Collects at most `length` rows to the driver."""
    sums = dict(df.groupBy(index_col).agg(F.sum(value)).collect())
    return [sums.get(index, 0) for index in range(length)]


def _permute_rank(rank: Column, shard_lengths: list[int]) -> Column:
    """Permute ranks within each shard using a golden-ratio stride, which spaces consecutive ranks roughly evenly.

    The stride is coprime with the shard length, so every position is used exactly once.
    """

    def find_coprime_stride(length: int) -> int:
        return next(
            stride
            for stride in count(round(length * _INVERSE_GOLDEN_RATIO))
            if gcd(stride, length) == 1
        )

    length, stride = (
        collection_literal(values, "array<decimal(18, 0)>")[col("shard")]
        for values in (shard_lengths, list(map(find_coprime_stride, shard_lengths)))
    )
    return (rank.cast("decimal(18, 0)") * stride % length).cast("bigint")


def _balance_slots(
    previous_shards: Sequence[int], sizes: Sequence[int], shard_count: int
) -> list[int]:
    """Evict slots that fit within a shard's excess load, then greedily assign all unassigned slots, largest first."""
    shards = [
        shard if shard < shard_count else _UNASSIGNED for shard in previous_shards
    ]
    loads = Counter()
    for shard, size in zip(shards, sizes):
        loads[shard] += size
    target_size = sum(sizes) / shard_count
    nonempty_slots = sorted(
        (slot for slot, size in enumerate(sizes) if size), key=lambda slot: -sizes[slot]
    )
    for slot in nonempty_slots:
        if (
            shards[slot] != _UNASSIGNED
            and loads[shards[slot]] - sizes[slot] >= target_size
        ):
            loads[shards[slot]] -= sizes[slot]
            shards[slot] = _UNASSIGNED

    def assign_to_least_loaded(
        slots: Sequence[int], weights: Sequence[int], initial_loads: Counter
    ) -> None:
        load_heap = sorted(
            (initial_loads[shard], shard) for shard in range(shard_count)
        )
        for slot in slots:
            if shards[slot] == _UNASSIGNED:
                load, shards[slot] = load_heap[0]
                heapq.heapreplace(load_heap, (load + weights[slot], shards[slot]))

    assign_to_least_loaded(nonempty_slots, sizes, loads)
    # Use empty slots to balance the slot count per shard, so that future records are also distributed evenly.
    assign_to_least_loaded(range(len(shards)), [1] * len(shards), Counter(shards))
    return shards

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from coverbook.llm.jobs import document_shards
from coverbook.llm.sharding import (
    SlotMapStore,
    assign_shards,
    create_slot_map,
    write_shards,
)
from tests.compare import as_dict, row_multiset
from tests.llm.corpora import (
    make_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    write_corpus,
)


def get_shard_totals(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_contiguous_positions(rows, column):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_contiguous_and_colocate_duplicate_texts(
    spark, medium_tables
):
    rows = document_shards(spark, medium_tables).collect()
    documents = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in documents}
    assert sorted(row[:3] for row in rows) == [
        (key, len(text) + 1, zlib.crc32(text)) for key, text in texts.items()
    ]
    assert get_shard_totals(rows).keys() == set(range(16))
    assert max(get_shard_totals(rows).values()) < 1.01 * min(
        get_shard_totals(rows).values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_positions(rows, "slot")


def test_hot_text_key_is_split_across_shards(spark, tmp_path):
    documents = [
        (doc_id, random_text(doc_id * (doc_id % 3), 20)) for doc_id in range(1500)
    ]
    rows = document_shards(spark, write_corpus(tmp_path, documents)).collect()
    assert len(rows) == 1500
    assert max(get_shard_totals(rows).values()) < 1.05 * min(
        get_shard_totals(rows).values()
    )


@pytest.mark.parametrize(("key", "hot_id"), [("doc_id", None), ("text", 0)])
def test_heavily_duplicated_rows_are_split_across_shards(spark, key, hot_id):
    documents = [
        (
            (doc_id, random_text(doc_id, 20))
            if doc_id % 3
            else (hot_id, random_text(0, 20))
        )
        for doc_id in range(1500)
    ]
    df = with_colliding_columns(make_df(spark, documents))
    slot_map = create_slot_map(df, 16, key)
    rows = assign_shards(df, slot_map).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(documents)
    assert max(get_shard_totals(rows).values()) < 1.05 * min(
        get_shard_totals(rows).values()
    )
    assert_contiguous_positions(rows, "position")
    assert row_multiset(assign_shards(df.repartition(5), slot_map)) == Counter(
        map(tuple, rows)
    )


@pytest.mark.parametrize("repeats", [2, 5])
def test_duplicate_rows_are_spaced_apart_within_shard(spark, repeats):
    df = make_df(
        spark, [(doc_id, random_text(doc_id, 3)) for doc_id in range(600)] * repeats
    )
    rows = assign_shards(df, create_slot_map(df, 3)).collect()
    assert_contiguous_positions(rows, "position")
    row_counts = Counter(row.shard for row in rows)
    positions_by_doc = defaultdict(list)
    for row in rows:
        positions_by_doc[row.shard, row.doc_id].append(row.position)
    assert len(positions_by_doc) == 600
    for (shard, _), positions in positions_by_doc.items():
        assert min(
            curr - prev for prev, curr in pairwise(sorted(positions))
        ) > row_counts[shard] / (2 * repeats)


def test_adding_shard_rebalances_by_moving_rows_only_to_new_shard(spark, tmp_path):
    df = make_df(spark, [(doc_id, "x" * (doc_id % 97)) for doc_id in range(4000)])
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    old_map = store.advance(df, 4)
    new_map = store.advance(df, 5)
    assert (store.versions(), store.load(1), store.load()) == ([1, 2], old_map, new_map)
    before = as_dict(assign_shards(df, old_map), "doc_id", "shard")
    after = assign_shards(df, new_map).collect()
    assert {row.shard for row in after if row.shard != before[row.doc_id]} == {4}
    assert max(get_shard_totals(after).values()) < 1.01 * min(
        get_shard_totals(after).values()
    )

    downsized_map = store.advance(df, 3)
    assert all(
        curr == prev
        for curr, prev in zip(downsized_map.shards, new_map.shards)
        if prev < 3
    )
    with pytest.raises(FileExistsError):
        store.save(new_map)


def test_sharding_edge_case_rows_preserves_columns_and_is_independent_of_partitioning(
    spark, tmp_path
):
    df = with_colliding_columns(make_df(spark, edge_case_rows()))
    slot_map = create_slot_map(df, 3)
    sharded_df = assign_shards(df, slot_map)
    rows = sharded_df.collect()
    assert_contiguous_positions(rows, "position")
    assert sorted(row.size for row in rows) == sorted(
        len((row[1] or "").encode()) + 1 for row in edge_case_rows()
    )
    assert {
        row[name] for row in rows for name in ("_slot", "_block", "_input_0", "a.b")
    } == {"mine"}
    assert row_multiset(assign_shards(df.repartition(5), slot_map)) == Counter(
        map(tuple, rows)
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        positions = sum(
            (
                pq.read_table(file)["position"].to_pylist()
                for file in sorted(shard_dir.glob("*.parquet"))
            ),
            [],
        )
        assert positions == list(range(len(positions)))


def test_distributes_slots_evenly_for_empty_input(spark):
    assert set(Counter(create_slot_map(make_df(spark, []), 16).shards).values()) == {
        256
    }

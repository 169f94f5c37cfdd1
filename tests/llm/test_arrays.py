import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coverbook.llm import arrays, tiles
from tests.llm.corpora import spaced_words

quick_settings = settings(deadline=None, database=None, max_examples=60)
texts = st.lists(
    st.none() | st.text(" \t\n\x0b\x1c\x85\xa0ab😀", max_size=12), max_size=8
)


@quick_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varint_encoding_round_trips(segments):
    values = np.array(sum(segments, []), np.int64)
    encoded = arrays.encode_varints(
        values,
        arrays.segment_offsets(np.array([len(seg) for seg in segments], np.int64)),
    )
    assert [
        arrays.decode_varints(encoded[i : i + 1]).tolist() for i in range(len(segments))
    ] == segments


@quick_settings
@given(texts)
def test_splits_words_on_ascii_whitespace_only(input_texts):
    words = arrays.split_words(pa.array(input_texts, pa.string()))
    assert words.distinct.take(words.numbers).to_pylist() == sum(
        map(spaced_words, input_texts), []
    )
    assert words.lengths.tolist() == [len(spaced_words(text)) for text in input_texts]


@quick_settings
@given(st.lists(texts, max_size=4), st.integers(1, 60))
def test_rebatching_preserves_texts_and_order(groups, max_bytes):
    batches = (
        pa.record_batch({"text": pa.array(group, pa.string())}) for group in groups
    )
    rebatched = [
        batch["text"].to_pylist()
        for batch in arrays.rebatch_by_text_bytes(batches, max_bytes)
    ]
    assert sum(rebatched, []) == sum(groups, [])
    assert all(
        sum(len((text or "").encode()) for text in batch[:-1]) < max_bytes
        for batch in rebatched
    )


def test_computes_intersection_sizes_for_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(tiles, "_STEP_CELLS", 700)
    rng = np.random.default_rng(0)
    left, right = (
        [set(rng.zipf(1.2, rng.integers(0, 80)) % 3000) for _ in range(n_rows)]
        for n_rows in (90, 70)
    )
    columns = (
        pa.chunked_array([pa.array(map(list, side), pa.list_(pa.int64()))])
        for side in (left, right)
    )
    assert tiles.compute_intersection_sizes(*columns).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


@quick_settings
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_spanning_edges_point_to_min_node_in_component(edges):
    min_nodes = {node: node for edge in edges for node in edge}
    for a, b in edges * len(edges):
        min_nodes[a] = min_nodes[b] = min(min_nodes[a], min_nodes[b])
    nodes, roots = tiles.compute_spanning_edges(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in min_nodes.items() if node != root
    }

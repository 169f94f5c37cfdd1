import random
from collections import Counter
from itertools import combinations

import pytest

from coverbook.llm import jaccard, ngrams
from coverbook.llm.jaccard import JaccardJoin, deduplicate_by_component
from tests.compare import as_dict, row_multiset, collect_rows
from tests.llm.corpora import (
    make_df,
    lower_words,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)


def shingles(text, width):
    words = lower_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force(rows, percent, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    component_ids = {doc_id: doc_id for doc_id in sets}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sets, edges, component_ids


def make_near_duplicates(seed):
    """Generate texts by making a few edits to earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_text(i, 10 + 6 * i, 40).split() for i in range(8)]
    while len(texts) < 260:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = random_text(
                rng.randrange(10**6), rng.randrange(3), 40
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (90, 1)])
def test_edges_and_components_match_brute_force_across_blocks(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 4000)
    rows = make_near_duplicates(percent)
    sets, edges, component_ids = brute_force(rows, percent, width)
    join = JaccardJoin(make_df(spark, rows), percent / 100, width)
    assert sorted(collect_rows(join.components())) == [
        (key, len(sets[key]), component_ids[key]) for key in sorted(sets)
    ]

    representatives = as_dict(join.members(), "doc_id", "representative")
    assert representatives == {
        key: min(other for other in sets if sets[other] == sets[key]) for key in sets
    }
    expected_pairs = [
        (*pair, overlap)
        for pair, overlap in edges.items()
        if set(pair) <= set(representatives.values())
    ]
    assert sorted(collect_rows(join.pairs().drop("similarity"))) == expected_pairs

    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    expected = [
        (key, len(sets[key]), component_ids[key], degrees[key]) for key in sorted(sets)
    ]
    assert sorted(collect_rows(join.link_counts())) == expected


def test_link_counts_include_duplicates_and_are_zero_for_empty_text_or_null_id(spark):
    link_counts = (
        JaccardJoin(with_colliding_columns(make_df(spark, edge_case_rows())))
        .link_counts()
        .collect()
    )
    assert len(link_counts) == len(edge_case_rows())
    linked_rows = sorted(
        (row.doc_id, row.component_id, row.n_links)
        for row in link_counts
        if row.n_links != 0
    )
    assert linked_rows == [
        (4, 4, 3),
        (4, 4, 3),
        (5, 4, 3),
        (6, 4, 3),
        (7, 7, 1),
        (10, 7, 1),
    ]
    assert JaccardJoin(make_df(spark, [])).link_counts().collect() == []


def test_finds_edges_in_initially_skipped_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 3000)
    # The small vocabulary leaves no rare shingles, so a row's matches can be in any block.
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(f"w{word}" for word in rng.sample(range(18), 7)))
        for doc_id in range(150)
    ]
    _, edges, expected = brute_force(rows, 75, 1)
    assert 10 < len(edges) < 60
    assert (
        as_dict(
            JaccardJoin(make_df(spark, rows), shingle_words=1).components(),
            "doc_id",
            "component_id",
        )
        == expected
    )


def test_large_near_duplicate_cluster_averages_at_most_two_block_probes_per_row(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 20_000)
    probe_counts = []
    original_links = JaccardJoin._links

    def spy_links(join, probes_df):
        probe_counts.append(probes_df.select("row", "block").distinct().count())
        return original_links(join, probes_df)

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    rows = [(doc_id, f"{random_text(0, 80)} own{doc_id}") for doc_id in range(900)]
    assert set(
        as_dict(
            JaccardJoin(make_df(spark, rows)).components(), "doc_id", "component_id"
        ).values()
    ) == {0}
    assert sum(probe_counts) <= 2 * len(rows)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    threshold_rows = [
        (20, "a b c d e f g"),
        (21, "a b c d e f g h"),
        (22, "x a b c d e f"),
    ]
    documents = with_colliding_columns(
        make_df(spark, [*edge_case_rows(), *threshold_rows])
    )
    deduplicated_df = deduplicate_by_component(
        documents, JaccardJoin(documents).components()
    )
    assert deduplicated_df.columns == documents.columns
    rows = row_multiset(deduplicated_df)
    assert not rows - row_multiset(documents)
    expected_ids = [1, 2, 3, 4, 7, None, None, -8, 9, 2**62, 20, 22]
    assert sorted(str(row[0]) for row in rows.elements()) == sorted(
        map(str, expected_ids)
    )

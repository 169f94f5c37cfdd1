from collections import Counter

import pytest

from coverbook.llm import mixing
from coverbook.llm.jobs import source_mix
from coverbook.operators import joins
from tests.compare import as_dict, row_multiset
from tests.llm.corpora import (
    make_df,
    edge_case_rows,
    spaced_words,
    with_colliding_columns,
    write_corpus,
)


def test_redistributes_excess_budget_and_approximates_source_targets(spark, tmp_path):
    sources = ["a"] * 500 + ["b"] * 2000 + ["c"] * 7000 + [None] * 500
    documents = [
        (doc_id, "two words", "en", source) for doc_id, source in enumerate(sources)
    ]
    rows = source_mix(spark, write_corpus(tmp_path, documents)).collect()
    # Splitting 30,000 words 5:2:1:5 exceeds the caps for "a" and null; redistributing the excess also caps "b".
    targets = {"a": 2000, "b": 8000, "c": 18_000, None: 2000}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.02)
    assert {(row.source, row.copies) for row in rows} == {
        ("a", 2),
        ("b", 2),
        ("c", 1),
        ("c", 2),
        (None, 2),
    }


def test_small_sources_approximate_targets_across_seeds(spark, medium_tables):
    samples = [source_mix(spark, medium_tables, seed=seed).collect() for seed in (0, 1)]
    assert sorted(samples[0]) != sorted(samples[1])
    for rows in samples:
        target_ratios = Counter()
        for row in rows:
            target_ratios[row.source] += row.taken / row.target
        assert all(0.97 < ratio < 1.03 for ratio in target_ratios.values())


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    weights = as_dict(
        mixing.assign_round_robin_weights(make_df(spark, edge_case_rows())),
        "source",
        "weight",
    )
    assert weights == {"": 5, "B": 2, "a": 1, "é": 5, "￿": 2, "😀": 1, None: 5}


def test_sampling_rate_is_zero_for_unweighted_or_empty_source(spark):
    documents = make_df(
        spark, [(1, "x y", None, "a"), (2, "x y", None, "b"), (3, None, None, "c")]
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("c", 9.0), ("unused", 9.0)], "source string, weight double"
    )
    assert as_dict(
        mixing.compute_sampling_rates(documents, weights, budget=0.25), "source", "rate"
    ) == {"a": 0.5, "b": 0, "c": 0}


def test_mix_matches_sampled_copy_counts_regardless_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    documents = with_colliding_columns(make_df(spark, edge_case_rows()))
    rates = mixing.compute_sampling_rates(
        documents, mixing.assign_round_robin_weights(documents)
    )
    expected = Counter()
    for row in mixing.sample_copy_counts(documents, rates).collect():
        assert row.size == len(spaced_words(row.text))
        expected[row.doc_id, row.text, "mine"] += row.copies
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    mixed_df = mixing.mix_corpus(documents.repartition(5), rates)
    assert mixed_df.columns == documents.columns
    assert row_multiset(mixed_df.select("doc_id", "text", "copies")) == expected

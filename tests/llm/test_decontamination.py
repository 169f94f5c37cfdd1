from collections import Counter

from coverbook.llm.decontamination import (
    build_index,
    compute_contamination,
    find_matches,
)
from coverbook.llm.tables import materialize_to_parquet, without
from tests.compare import row_multiset, collect_rows
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    tokenize_words,
    make_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)


def find_occurrences(text, items, window_words):
    words = tokenize_words(text)
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in items
    ):
        length = min(window_words, len(item_words))
        windows = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in windows:
                yield item_id, start, start + length - 1


def test_matches_equal_brute_force_without_rare_words(spark):
    rows = [
        *edge_case_rows(),
        *((100 + seed, random_text(seed, seed, 3)) for seed in range(60)),
    ]
    items = [(seed, random_text(1000 + seed, 3 + seed, 3)) for seed in range(6)]
    documents = with_colliding_columns(make_df(spark, rows))
    index = build_index(documents)
    matches = materialize_to_parquet(
        find_matches(index, make_df(spark, items, BENCHMARK_SCHEMA), window_words=5)
    )
    row_spans = [set(find_occurrences(row[1], items, 5)) for row in rows]
    expected = {
        (row[0], *span, True) for row, spans in zip(rows, row_spans) for span in spans
    }
    assert row_multiset(matches.drop("doc_key")) == Counter(expected)

    hit_counts = [
        len({pos for _, first, last in spans for pos in range(first, last + 1)})
        for spans in row_spans
    ]
    metrics_df = compute_contamination(documents, index, matches).select(
        "doc_id", "n_hit"
    )
    assert row_multiset(metrics_df) == Counter(
        (row[0], count) for row, count in zip(rows, hit_counts)
    )
    clean_df = without(documents, matches)
    assert clean_df.columns == documents.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == Counter(
        row[:2] for row, spans in zip(rows, row_spans) if not spans
    )


def test_proximity_matches_allow_inserted_and_swapped_words(spark):
    rows = [
        (1, "so: Red, green, blue; black!"),
        (2, "red green and blue black"),
        (3, "red green black blue"),
        (4, "red green x y z blue black"),
        (5, "green blue black"),
    ]
    index = build_index(make_df(spark, rows))
    items = make_df(spark, [(7, "red green blue black")], BENCHMARK_SCHEMA)
    matches = find_matches(index, items, slop=1).select(
        "doc_id", "first_word", "last_word", "is_exact"
    )
    assert sorted(collect_rows(matches)) == [
        (1, 1, 4, True),
        (2, 0, 4, False),
        (3, 0, 3, False),
    ]
    assert find_matches(index, make_df(spark, [], BENCHMARK_SCHEMA)).collect() == []

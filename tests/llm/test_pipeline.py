from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from coverbook.llm.tables import materialize_to_parquet
from tests.llm.corpora import (
    make_df,
    edge_case_rows,
    with_colliding_columns,
    write_corpus,
)


def test_each_stage_handles_injected_rows_and_preserves_others(spark, small_tables):
    sample = [
        tuple(row.values())
        for row in pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    ]
    benchmark_text = pq.read_table(f"{small_tables}/benchmark.parquet")["text"][
        0
    ].as_py()
    # Reversing the word order preserves the language without creating a near-duplicate of a sample document.
    original, other = (" ".join(row[1].split()[::-1]) for row in sample[:2])
    injected_rows = list(
        enumerate(
            [
                original,
                original,
                f"{original} the end",
                f"{other} {benchmark_text}",
                "ёж " * 60,
            ],
            start=500,
        )
    )
    edge_cases = [(row[0] and row[0] + 1000, *row[1:]) for row in edge_case_rows()]
    docs = with_colliding_columns(make_df(spark, sample + injected_rows + edge_cases))
    columns, id_counts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_to_parquet(stage(spark, docs, small_tables))
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    def get_remaining_injected_ids(stage_name):
        return [
            doc_id
            for doc_id, _ in injected_rows
            if doc_id in id_counts_by_stage[stage_name]
        ]

    assert get_remaining_injected_ids("language") == [500, 501, 502, 503]
    assert sum(
        row[0] in id_counts_by_stage["language"] for row in sample
    ) >= 0.99 * len(sample)
    assert get_remaining_injected_ids("near_duplicates") == [500, 503]
    assert get_remaining_injected_ids("decontamination") == [500]
    assert (
        id_counts_by_stage["mixing"].keys()
        <= id_counts_by_stage["decontamination"].keys()
    )
    assert (
        max(count for doc_id, count in id_counts_by_stage["mixing"].items() if doc_id)
        == 2
    )
    assert id_counts_by_stage["sharding"] == id_counts_by_stage["mixing"]
    assert docs.select("shard").distinct().count() == 16


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

"""Compare jobs with their reference SQL on sample and edge-case tables, and check handling of empty input."""

import re
from inspect import signature

import pytest

from coverbook.catalog import discover_jobs
from coverbook.cli import main
from tests.compare import assert_results_equal, get_physical_plan, run_statement
from tests.llm.corpora import edge_case_rows, random_text, write_corpus

JOBS = discover_jobs("llm")
SQL_STATEMENTS = {
    "language_model_scores": "language_model_scores",
    "near_duplicates": "near_duplicates",
    "benchmark_contamination": "benchmark_contamination",
    "document_licenses": "base_license_phrases",
    "document_quality": "base_quality_figures",
}
JOBS_WITHOUT_PYTHON_UDFS = {
    "document_shards",
    "source_mix",
    "benchmark_contamination",
    "document_licenses",
}


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    notices = "CC-BY-NC; under\nthe MIT License. Under the MİT license, (cc by nc sa) Apache License, Version 2.0"
    items = [
        (10, random_text(1, 25)),
        (9, random_text(1, 12)),
        (9, random_text(1, 12)),
        (3, "One!"),
        (4, None),
        (5, "..."),
    ]
    items += [(None, "a a"), (6, "éa éa"), (7, "Éa ÉA")]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), [*edge_case_rows(), (11, notices)], items
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    expected = run_statement(SQL_STATEMENTS[name], input_dir)
    result = JOBS[name](spark, input_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(result))
    assert name not in JOBS_WITHOUT_PYTHON_UDFS or not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(result)
    )
    sort_keys = [(column, "ascending") for column in expected.column_names]
    assert_results_equal(
        result.select(expected.column_names).toArrow().sort_by(sort_keys),
        expected.sort_by(sort_keys),
    )


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if "input_dir" in signature(job).parameters],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus(tmp_path)).collect() == []


def test_quality_ablations_reads_metrics_written_by_document_quality(
    spark, odd_tables, tmp_path, capsys
):
    ledger_args = ["--ledger-dir", str(tmp_path / "ledger")]
    assert (
        main(["document_quality", "--input-dir", odd_tables, *ledger_args], JOBS) == 0
    )
    assert main(["quality_ablations", *ledger_args], JOBS) == 0
    assert "documents_regained" in capsys.readouterr().out

import pyarrow.parquet as pq
import pytest

from coverbook.llm import language
from coverbook.llm.jobs import languages
from coverbook.llm.tables import read_table
from coverbook.llm.text_model import fit_text_model
from tests.compare import as_dict, collect_rows
from tests.llm.corpora import (
    PAGE_SCHEMA,
    make_df,
    edge_case_rows,
    with_colliding_columns,
)

# Two synthetic languages with the same structure and one shared word, "mimi".
FIRST = "tata kata taka mimi"
SECOND = "soso roso soro mimi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, f"{FIRST} " * 500, "de"),
        (2, f"{SECOND} " * 500, "FR-ca"),
        (3, "xy", None),
    ]
    return fit_text_model(make_df(spark, rows))


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    documents = read_table(spark, medium_tables, "documents")
    test_df = documents.where("doc_id % 2 = 1")
    text_model = fit_text_model(documents.where("doc_id % 2 = 0"), 40)
    predictions = language.identify_languages(
        language.extract_document_evidence(test_df), text_model, ["doc_id"]
    ).collect()
    labels = as_dict(test_df, "doc_id", "lang")
    assert sum(
        row.kept and row.language == labels[row.doc_id] for row in predictions
    ) >= 0.99 * len(labels)


def test_job_covers_documents_and_pages(spark, small_tables):
    rows = languages(spark, small_tables).collect()
    pages = {
        row["page_id"]: row["html"]
        for row in pq.read_table(f"{small_tables}/pages.parquet").to_pylist()
    }
    assert (
        len(rows)
        == len(pages) + pq.read_table(f"{small_tables}/documents.parquet").num_rows
    )
    matches_declared = [
        f'lang="{row.text_language}"' in pages[row.page_id]
        for row in rows
        if row.doc_id is None
    ]
    assert sum(matches_declared) >= 0.95 * len(pages)


def test_declared_language_and_host_resolve_ambiguous_text(spark, model):
    background = [
        (0, FIRST, None, "a.one.example"),
        (0, SECOND, None, "b.one.example"),
        (0, SECOND, None, "two.test"),
    ]
    background.append((0, FIRST, None, "three.test"))
    cases = [
        (1, "mimi", None, None),
        (2, "mimi", "fr-FR", None),
        (3, "mimi", None, "site.example.at"),
        (4, "mimi", None, "A.one.example."),
        (5, "mimi", None, "b.one.example"),
        (6, "mimi", None, "new.two.test"),
        (7, SECOND, "de", "a.one.example"),
        (8, "это совсем другой язык", None, "a.one.example"),
        (9, "123 ... 456", "de", "a.one.example"),
    ]
    evidence = spark.createDataFrame(
        background * 80 + cases, "id int, text string, declared string, host string"
    )
    rows = {
        row.id: row
        for row in language.identify_languages(evidence, model, ["id"]).collect()
    }
    assert rows[1].confidence == pytest.approx(0.5, abs=0.02)
    assert [rows[case].language for case in range(2, 10)] == [
        "fr",
        "de",
        "de",
        "fr",
        "fr",
        "fr",
        "und",
        "und",
    ]
    # The declared language is correct with probability 0.9; the other two languages split the remaining 0.1.
    assert rows[2].confidence == pytest.approx(0.9 / (0.9 + 0.05), abs=0.01)
    assert [case for case in range(1, 10) if not rows[case].kept] == [1, 8, 9]


def test_extracts_visible_text_declared_language_and_host_from_pages(spark):
    pages = [
        (
            1,
            "https://me@Shop.example.org:8080/a?b",
            "<HTML class=x LANG='de-AT'><script>a<b</script>one&amp;<p>two",
        ),
        (
            2,
            "example.net/x",
            '<meta content="fr" http-equiv="Content-Language"><!-- <p>no -->three<style>never closed',
        ),
        (3, None, None),
    ]
    rows = collect_rows(
        language.extract_page_evidence(
            with_colliding_columns(make_df(spark, pages, PAGE_SCHEMA))
        )
    )
    assert [
        (page_id, text and text.split(), *rest) for page_id, text, *rest in rows
    ] == [
        (1, ["one", "two"], "de", "Shop.example.org"),
        (2, ["three"], "fr", "example.net"),
        (3, None, None, None),
    ]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    evidence = language.extract_document_evidence(
        with_colliding_columns(make_df(spark, edge_case_rows()))
    )
    rows = language.identify_languages(evidence, model, ["doc_id"]).collect()
    assert len(rows) == len(edge_case_rows())
    assert {row[1:] for row in rows if row.doc_id in (1, 2, 3)} == {
        ("und", 0.0, "und", False)
    }

import random

import pyarrow.parquet as pq
import pytest

from coverbook.llm import quality
from coverbook.llm.jobs import document_quality
from tests.compare import as_dict
from tests.llm.corpora import make_df, with_colliding_columns


def words(count):
    rng = random.Random(count)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(count)]


def make_document(template):
    doc_words = words(100)
    return "\n".join(
        template.format(" ".join(doc_words[i : i + 10])) for i in range(0, 100, 10)
    )


CLEAN_DOCUMENT = make_document("{}.")

# Each document is designed to fail exactly one quality rule.
LOW_QUALITY_DOCUMENTS = {
    "too_short": " ".join(words(49)) + ".",
    "repeated_phrases": " ".join(words(30) * 2) + ".",
    "odd_word_length": " ".join(word * 3 for word in words(60)) + ".",
    "many_symbols": CLEAN_DOCUMENT.replace("a", "#"),
    "few_letter_words": " ".join(f"{word} {i % 10}" for i, word in enumerate(words(60)))
    + ".",
    "shouting": CLEAN_DOCUMENT.upper(),
    "dominant_word": " spam ".join(words(60)) + ".",
    "broken_encoding": CLEAN_DOCUMENT.replace("a", "�"),
    "duplicate_lines": CLEAN_DOCUMENT + "\nagain." * 7,
    "many_digits": " ".join(f"{word}123" for word in words(60)) + ".",
    "many_exclamations": CLEAN_DOCUMENT.replace(" ", "! "),
    "overlong_word": f"{CLEAN_DOCUMENT} {'x' * 501}.",
    "bullet_lines": make_document("- {}."),
    "ellipsis_lines": make_document("{}..."),
    "few_sentences": make_document("{}"),
}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        *enumerate(LOW_QUALITY_DOCUMENTS.values()),
        (100, CLEAN_DOCUMENT),
        (101, make_document("- {}")),
        (102, None),
    ]
    return quality.write_quality_metrics(with_colliding_columns(make_df(spark, rows)))


def test_each_rule_sets_its_own_bit(ledger):
    assert list(LOW_QUALITY_DOCUMENTS) == list(quality.RULES)
    assert as_dict(quality.apply_policy(ledger), "doc_id", "failed_rules") == {
        **{bit: [rule] for bit, rule in enumerate(LOW_QUALITY_DOCUMENTS)},
        100: [],
        101: ["bullet_lines", "few_sentences"],
        102: ["too_short"],
    }


def test_applies_different_policy_versions_to_same_metrics(ledger):
    def get_rejected_ids(version):
        return {
            row.doc_id
            for row in quality.apply_policy(ledger, version).collect()
            if not row.kept
        }

    assert get_rejected_ids(1) == {0, 1, 102}
    assert get_rejected_ids(2) == {*range(8), 101, 102}


def test_ablations_report_effect_of_removing_each_rule(ledger):
    ablations = {
        row.rule: row[2:] for row in quality.compute_rule_ablations(ledger).collect()
    }
    assert len(ablations) == len(quality.RULES)
    assert ablations["too_short"] == (2, 2, 49, 0)
    assert ablations["bullet_lines"] == (2, 1, 110, 0)
    assert ablations["many_digits"] == (1, 0, 0, 0)


def test_filter_decisions_match_quality_labels(spark, medium_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    }
    results = document_quality(spark, medium_tables).collect()
    rows = [row for row in results if row.doc_id in labels and row.n_words >= 50]
    assert sum(row.kept == labels[row.doc_id] for row in rows) >= 0.99 * len(rows)

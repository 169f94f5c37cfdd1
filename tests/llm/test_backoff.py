import math
from collections import Counter

import pytest

from coverbook.llm import backoff, ngrams
from tests.llm.corpora import (
    make_df,
    lower_words,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)


@pytest.fixture(autouse=True)
def many_blocks_and_buckets(monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 400)
    monkeypatch.setattr(ngrams, "BUCKET_NGRAMS", 2000)


def count(texts, order):
    counts = Counter()
    for words in map(lower_words, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def log_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = lower_words(text)
    return sum(
        math.log(score_ngram(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def assert_scores(result_df, expected):
    actual_scores = sorted(
        (str(row.doc_id), row.log_score) for row in result_df.collect()
    )
    expected_scores = sorted((str(doc_id), score) for doc_id, score in expected)
    assert actual_scores == [
        (doc_id, pytest.approx(score)) for doc_id, score in expected_scores
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = [
        *edge_case_rows(),
        *((100 + seed, random_text(seed, seed, 6)) for seed in range(40)),
    ]
    corpus_counts = count([row[1] for row in rows], order)
    expected = []
    for doc_id, text, *_ in rows:
        other_counts = Counter(
            {
                ngram: corpus_counts[ngram] - n
                for ngram, n in count([text], order).items()
            }
        )
        expected.append((doc_id, log_score(text, other_counts, order)))
    assert_scores(
        backoff.score_leave_one_out(
            with_colliding_columns(make_df(spark, rows)), order
        ),
        expected,
    )


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    train_rows = [(seed, random_text(seed, 80, 9)) for seed in range(30)]
    rows = [(1, None), *((seed, random_text(seed, 70, 12)) for seed in range(50, 70))]
    model = backoff.train(make_df(spark, train_rows), folder=str(tmp_path / "counts"))
    counts = count([text for _, text in train_rows], 3)
    assert model.counts.count() == len(counts) - 1
    assert_scores(
        backoff.score(make_df(spark, rows), model),
        [(key, log_score(text, counts, 3)) for key, text in rows],
    )


def test_score_matches_manual_calculation(spark):
    documents = make_df(spark, [(1, "a b c b d"), (2, "A b d x"), (3, None)])
    scores = {
        row.doc_id: row for row in backoff.score_leave_one_out(documents).collect()
    }
    # In document 1, P(a) = 1/5, P(b | a) = 1, P(d | b) = 1/2, and "x" is out of vocabulary.
    assert math.exp(scores[2].log_score) == pytest.approx(
        1 / 5 * 1 * (0.4 / 2) * (0.4**3 / 5)
    )
    assert (scores[2].n_words, scores[2].n_backed_off, scores[2].n_unknown) == (4, 2, 1)
    assert (scores[3].n_words, scores[3].log_score, scores[3].perplexity) == (
        0,
        0,
        None,
    )

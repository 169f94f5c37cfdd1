"""N-gram scoring with stupid backoff (Brants et al., "Large Language Models in Machine Translation", 2007).

A word's score is the count of the longest known n-gram ending in it divided by the count of that n-gram's context,
multiplied by a fixed factor for each context word dropped. An out-of-vocabulary word backs off once more and is scored
with a count of 1. Shorter contexts at the start of a document are not penalized. Text is split on ASCII whitespace, and
ASCII letters are lowercased.

A null or empty text has no words, a log score of 0 and a null perplexity. Each input row produces one output row, and
duplicate rows count as separate documents. Other input columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, try_divide

from coverbook.llm.arrays import (
    segment_ids,
    factorize_pairs,
    segment_positions,
    segment_reduce,
)
from coverbook.llm.ngrams import Block, CountLookup, encode
from coverbook.llm.tables import materialize_to_parquet

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backed_off bigint, n_unknown bigint, log_score double"


@dataclass(frozen=True)
class NgramModel:
    """Unpruned `counts` of all n-grams up to length `order` in a corpus of `n_words` words."""

    counts: DataFrame
    order: int
    n_words: int


def train(
    documents: DataFrame, order: int = NGRAM_ORDER, folder: str | None = None
) -> NgramModel:
    """Count the n-grams in a trusted corpus and write the counts to a new Parquet folder."""
    corpus = encode(documents)
    return NgramModel(
        materialize_to_parquet(
            corpus.count_table(partial(_count_ngrams, order)), folder
        ),
        order,
        corpus.n_words,
    )


def score(
    documents: DataFrame, model: NgramModel, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_backed_off`, `n_unknown`, natural `log_score` and `perplexity`."""
    return _score_documents(documents, model.order, backoff, model)


def score_leave_one_out(
    documents: DataFrame, order: int = NGRAM_ORDER, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Like `score`, but use a model of all other documents so that a document cannot inflate its own score."""
    return _score_documents(documents, order, backoff, None)


def _score_documents(
    documents: DataFrame, order: int, backoff: float, model: NgramModel | None
) -> DataFrame:
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    corpus = encode(documents)
    score_fn = partial(
        _score_block, order, backoff, (model or corpus).n_words, model is None
    )
    scores = corpus.join_counts(
        partial(_count_ngrams, order),
        order,
        score_fn,
        _SCORES_SCHEMA,
        model.counts if model else None,
    )
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _iter_document_ngrams(order: int, block: Block) -> Iterator[np.ndarray]:
    """Yield the n-gram keys for each length, excluding n-grams that cross a document boundary."""
    positions = segment_positions(block.lengths)
    return (
        keys[positions >= context_length]
        for context_length, keys in enumerate(block.ngrams(order))
    )


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = zip(
        *(
            np.unique(keys, return_counts=True)
            for keys in _iter_document_ngrams(order, block)
        )
    )
    return np.concatenate(keys), np.concatenate(counts)


def _score_block(
    order: int,
    backoff: float,
    model_words: int,
    holds_block: bool,
    block: Block,
    counts_of: CountLookup,
) -> pa.Table:
    """Score a block in increasing n-gram order, with each known n-gram overriding the lower-order score."""
    model_counts = counts_of(_count_ngrams(order, block)[0])
    doc_indices = segment_ids(block.lengths)
    max_orders = np.minimum(segment_positions(block.lengths) + 1, order).astype(
        np.int16
    )
    context_counts = np.maximum(model_words - block.lengths * holds_block, 1)[
        doc_indices
    ]
    relative_freqs = 1 / context_counts
    matched_orders = np.zeros_like(max_orders)
    for n, keys in enumerate(_iter_document_ngrams(order, block), start=1):
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        has_context = max_orders >= n
        counts = np.zeros_like(context_counts)
        counts[has_context], model_counts = (
            model_counts[key_indices],
            model_counts[len(unique_keys) :],
        )
        if holds_block:
            pair_codes, in_doc_counts = factorize_pairs(
                doc_indices[has_context], key_indices
            )
            counts[has_context] -= in_doc_counts[pair_codes]
        is_known = (counts > 0) & (context_counts > 0)
        relative_freqs[is_known], matched_orders[is_known] = (
            counts[is_known] / context_counts[is_known],
            n,
        )
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": block.lengths,
            "n_backed_off": np.bincount(
                doc_indices[matched_orders < max_orders], minlength=len(block.lengths)
            ),
            "n_unknown": np.bincount(
                doc_indices[matched_orders == 0], minlength=len(block.lengths)
            ),
            "log_score": segment_reduce(
                np.log(relative_freqs)
                + (max_orders - matched_orders) * np.log(backoff),
                block.lengths,
            ),
        }
    )

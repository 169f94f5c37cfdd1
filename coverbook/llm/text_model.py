"""A naive Bayes language identification model over the byte trigrams of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_extract, when
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from coverbook.llm.arrays import (
    segment_offsets,
    rebatch_by_text_bytes,
    from_binary,
    segment_ids,
    segment_reduce,
    mix64,
    split_words,
)
from coverbook.llm.expressions import hash_uniform, collection_literal
from coverbook.llm.tables import document_key, materialize_to_parquet
from coverbook.llm.tasks import Batches, batch_task

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 5000

# The model is collected to the driver and broadcast, so these limits cap its size at 256 MB.
MAX_LANGUAGES = 500
_NUM_FEATURES = 2**17

_SMOOTHING = 0.01
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TextModel:
    """The log probability of each hashed trigram in each of the `languages`.

    The first language is "undetermined". Its distribution is uniform, so it scores highest when no other language fits.
    """

    languages: list[str]
    log_probabilities: np.ndarray

    def with_likelihoods(self, records: DataFrame) -> DataFrame:
        """Replace `text` with `n_trigrams` and `likelihoods`, which holds one natural-log likelihood per language."""
        broadcast_model = records.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        @batch_task
        def score_batches(batches: Batches) -> Batches:
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                words = split_words(batch["text"])
                features, trigrams_per_word = _hash_trigrams(words.distinct)
                scores = [
                    words.totals(segment_reduce(log_probs[features], trigrams_per_word))
                    for log_probs in broadcast_model.value
                ]
                # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
                flat_scores = np.column_stack(scores).ravel() / 3
                likelihoods = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * len(scores), flat_scores
                )
                output = batch.drop_columns("text").append_column(
                    "n_trigrams", pa.array(words.totals(trigrams_per_word))
                )
                yield output.append_column("likelihoods", likelihoods)

        schema = StructType(list(records.drop("text").schema)).add(
            "n_trigrams", LongType()
        )
        return records.mapInArrow(
            score_batches, schema.add("likelihoods", ArrayType(DoubleType()))
        )


def language_code(tag: Column | str) -> Column:
    """Extract the lowercase language code from a tag such as `de-AT`; null if missing or undetermined."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]{2,})", 1)
    return when(~code.isin("", UNDETERMINED), code)


def fit_text_model(
    documents: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> TextModel:
    """Fit the model on a hash-based sample of about `sample_per_language` whole labelled documents per `lang`."""
    labelled_df = documents.select(
        "doc_id", "text", language_code("lang").alias("lang")
    ).where(col("lang").isNotNull())
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = [UNDETERMINED, *sorted(doc_counts)]
    fractions = collection_literal(
        {
            language: sample_per_language / count
            for language, count in doc_counts.items()
        },
        "map<string, double>",
    )
    sample_df = labelled_df.where(
        hash_uniform(0, document_key()) < fractions[col("lang")]
    )
    partial_counts = sample_df.mapInArrow(
        _count_trigrams, "lang string, feature bigint, count bigint"
    )
    totals = materialize_to_parquet(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    ).toArrow()
    counts = np.full((len(languages), _NUM_FEATURES), _SMOOTHING, np.float32)
    counts[
        np.asarray(pc.index_in(totals["lang"], pa.array(languages))), totals["feature"]
    ] += totals["count"]
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


@batch_task
def _count_trigrams(batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            features, trigrams_per_word = _hash_trigrams(words.distinct)
            word_counts = np.bincount(words.numbers, minlength=len(trigrams_per_word))
            counts = np.bincount(
                features, word_counts[segment_ids(trigrams_per_word)]
            ).astype(np.int64)
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "feature": seen,
                    "count": counts[seen],
                }
            )


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter byte, and the trigram count per word."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " ")
    padded = pc.binary_join_element_wise("", letters.cast(pa.string()), "", " ")
    data = from_binary(padded).astype(np.uint64)
    centres = np.flatnonzero(data != ord(" "))
    features = (
        mix64(data[centres - 1] << 16 | data[centres] << 8 | data[centres + 1])
        % _NUM_FEATURES
    )
    return features.astype(np.int64), np.diff(
        np.searchsorted(centres, segment_offsets(np.asarray(pc.binary_length(padded))))
    )

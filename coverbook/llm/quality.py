"""Text quality rules, stored as a table of per-document metrics and a bitmask of failed rules.

The text is scanned once to compute the metrics and evaluate every rule. Policies and ablations are then evaluated on
the bitmask, so trying another policy never rescans the text.

Words are split on ASCII whitespace, and only lines containing a word are counted. Null or empty text scores 0 on every
metric and fails as too short. Each input row produces one output row, even if its id is null or duplicated. Other
input columns are ignored, and empty input produces empty output.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_get,
    bitwise_not,
    col,
    count,
    expr,
    lit,
    posexplode,
    shiftleft,
    when,
)

from coverbook.llm.arrays import (
    TokenizedTexts,
    rebatch_by_text_bytes,
    segment_ids,
    factorize_pairs,
    segment_reduce,
    split_lines,
    split_words,
)
from coverbook.llm.tables import materialize_to_parquet
from coverbook.llm.tasks import Batches, batch_task

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_capital_words",
    "n_digits",
    "n_exclamations",
    "n_broken_chars",
    "top_word_count",
    "longest_word",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_sentence_lines",
)

# Failure condition for each rule. A rule's index is its bit position in persisted bitmasks, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "dominant_word": "100 * top_word_count > 30 * n_words",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_digits": "100 * n_digits > 25 * word_chars",
    "many_exclamations": "100 * n_exclamations > 20 * n_words",
    "overlong_word": "longest_word > 500",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_sentences": "100 * n_sentence_lines < 10 * n_lines",
}

_BATCH_BYTES = 4 * 2**20
_PHRASE_WORDS = 3


def build_rule_mask(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any `fatal` rule or more than `tolerated` of the `doubtful` rules."""

    fatal: int
    doubtful: int = 0
    tolerated: int = 0

    def keeps(self, failed_mask: Column) -> Column:
        soft_failure_count = bit_count(failed_mask.bitwiseAND(self.doubtful))
        return (failed_mask.bitwiseAND(self.fatal) == 0) & (
            soft_failure_count <= self.tolerated
        )


_BASE_RULES_MASK = build_rule_mask("too_short", "repeated_phrases")
_NOISE_RULES_MASK = build_rule_mask(
    "odd_word_length",
    "many_symbols",
    "few_letter_words",
    "shouting",
    "dominant_word",
    "broken_encoding",
)
_WORD_RULES_MASK = build_rule_mask("many_digits", "many_exclamations", "overlong_word")
_LINE_RULES_MASK = build_rule_mask(
    "duplicate_lines", "bullet_lines", "ellipsis_lines", "few_sentences"
)

# Published versions are immutable, so that filtering a corpus is exactly reproducible.
POLICIES = {
    1: QualityPolicy(fatal=_BASE_RULES_MASK),
    2: QualityPolicy(
        fatal=_BASE_RULES_MASK | _NOISE_RULES_MASK,
        doubtful=_WORD_RULES_MASK | _LINE_RULES_MASK,
        tolerated=1,
    ),
}
BASE_POLICY = min(POLICIES)
LATEST_POLICY = max(POLICIES)


def write_quality_metrics(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `doc_id`, all metrics and the `failed` rule bitmask to a new Parquet directory."""
    texts = documents.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    metrics_df = texts.mapInArrow(
        _compute_metrics,
        ", ".join(f"{name} bigint" for name in ("doc_id", *MEASUREMENTS)),
    )
    failure_bits = (
        shiftleft(expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    return materialize_to_parquet(
        metrics_df.withColumn("failed", reduce(operator.add, failure_bits)), folder
    )


def apply_policy(metrics_df: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Add the `kept` flag, the `policy_version` applied and the names of the `failed_rules`."""
    failed_rules = F.filter(
        lit(list(RULES)), lambda _, bit: bit_get("failed", bit) == 1
    )
    is_kept = POLICIES[version].keeps(col("failed"))
    return metrics_df.withColumns(
        {"kept": is_kept, "policy_version": lit(version), "failed_rules": failed_rules}
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = POLICIES[LATEST_POLICY]
) -> DataFrame:
    """For each `rule`, count the documents that fail it and the documents and words recovered by disabling it.

    `always_with` is the bitmask of other rules that every failing document also fails, which reveals redundant rules.
    """
    mask_counts = metrics_df.groupBy("failed").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    by_rule = mask_counts.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
    fails_rule = bit_get("failed", "bit") == 1
    other_failures = col("failed").bitwiseAND(bitwise_not(expr("shiftleft(1L, bit)")))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(col("failed"))
    return by_rule.groupBy("bit", "rule").agg(
        F.sum(col("documents") * fails_rule.cast("int")).alias("n_failed"),
        F.sum(col("documents") * is_recovered.cast("int")).alias("documents_regained"),
        F.sum(col("words") * is_recovered.cast("int")).alias("words_regained"),
        bit_and(when(fails_rule, other_failures)).alias("always_with"),
    )


@batch_task
def _compute_metrics(batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        metrics = _compute_word_metrics(
            split_words(batch["text"])
        ) | _compute_line_metrics(split_lines(batch["text"]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **{name: metrics[name] for name in MEASUREMENTS},
            }
        )


def _compute_word_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    word_lengths = np.asarray(pc.utf8_length(words.distinct), np.int64)
    doc_word_ids, counts = factorize_pairs(segment_ids(words.lengths), words.numbers)

    def count_matches(pattern: str) -> np.ndarray:
        return words.totals(pc.count_substring_regex(words.distinct, pattern))

    return {
        "n_words": words.lengths,
        "word_chars": words.totals(word_lengths),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_repeat_words": segment_reduce(
            _in_repeated_phrase(doc_word_ids).astype(np.int64), words.lengths
        ),
        "n_letter_words": words.totals(
            pc.match_substring_regex(words.distinct, r"\pL")
        ),
        "n_capital_words": words.totals(pc.utf8_is_upper(words.distinct)),
        "n_digits": count_matches("[0-9]"),
        "n_exclamations": count_matches("!"),
        "n_broken_chars": count_matches(r"[\x00-\x08\x{FFFD}]"),
        "top_word_count": segment_reduce(
            counts[doc_word_ids], words.lengths, np.maximum
        ),
        "longest_word": segment_reduce(
            word_lengths[words.numbers], words.lengths, np.maximum
        ),
    }


def _in_repeated_phrase(doc_word_ids: np.ndarray) -> np.ndarray:
    """Flag words in a repeated n-gram. Documents share no word ids, so cross-document n-grams never repeat."""
    ngram_ids = doc_word_ids
    for offset in range(1, _PHRASE_WORDS):
        ngram_ids, counts = factorize_pairs(ngram_ids[:-1], doc_word_ids[offset:])
    is_repeated = np.zeros(len(doc_word_ids), bool)
    for offset in range(_PHRASE_WORDS):
        is_repeated[np.flatnonzero(counts[ngram_ids] > 1) + offset] = True
    return is_repeated


def _compute_line_metrics(lines: TokenizedTexts) -> dict[str, np.ndarray]:
    doc_indices = segment_ids(lines.lengths)
    _, first_indices = np.unique(
        factorize_pairs(doc_indices, lines.numbers)[0], return_index=True
    )
    trimmed = pc.ascii_trim_whitespace(lines.distinct)

    def count_matching_lines(pattern: str) -> np.ndarray:
        return lines.totals(pc.match_substring_regex(trimmed, pattern))

    return {
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths
        - np.bincount(doc_indices[first_indices], minlength=len(lines.lengths)),
        "n_bullet_lines": count_matching_lines("^[-*•‣◦]"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)$"),
        "n_sentence_lines": count_matching_lines("[.!?\"'”»。！？]$"),
    }

"""Language identification by Bayesian fusion of four kinds of evidence.

A language's posterior is proportional to the product of three likelihoods (the text, the language declared in the HTML
and the URL's country-code TLD) and a prior estimated from the other records on the same host. The prior is smoothed
hierarchically: host towards domain, domain towards TLD, and TLD towards the whole corpus. The text likelihood therefore
dominates for long texts, while short texts are classified mainly by their metadata and prior.

Null evidence is ignored. Text without letters, including null and empty text, is marked undetermined and rejected, as
is all text if the model was fitted without labels. Ties are broken by language code in ascending order. Each input row
produces one output row, and duplicate rows each contribute to the priors. Empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from coverbook.llm.expressions import collection_literal
from coverbook.llm.tables import document_key, materialize_to_parquet
from coverbook.llm.text_model import UNDETERMINED, TextModel, language_code
from coverbook.operators.joins import hot_key_lookup_join

MIN_CONFIDENCE = 0.8

# Country-code TLDs that have one dominant language, keyed by that language.
COUNTRY_TLDS = {
    "ar": "ae eg jo sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar bo cl cu ec es mx pe py uy ve",
    "fi": "fi",
    "fr": "fr mc sn",
    "hu": "hu",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

# Patterns that extract each level of a hostname, ordered from least to most specific.
_HOST_LEVEL_PATTERNS = {
    "suffix": r"\.([a-z][a-z0-9-]*)$",
    "domain": r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*))$",
    "host": r"^(.+)$",
}
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


@dataclass(frozen=True)
class EvidenceWeights:
    """Assumed accuracy of the declared language and country-code TLD, and the parent prior's pseudocount in records."""

    declaration: float = 0.9
    suffix: float = 0.7
    smoothing: float = 10.0


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return each `page_id` with the visible `text`, `declared` language and `host` parsed from `html` and `url`."""
    declared_language = coalesce(
        *(
            language_code(regexp_extract("html", pattern, 1))
            for pattern in _DECLARED_LANGUAGE_PATTERNS
        )
    )
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    text = regexp_replace("html", _BOILERPLATE_PATTERN, " ")
    return pages.select(
        "page_id",
        text.alias("text"),
        declared_language.alias("declared"),
        host.alias("host"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Return the evidence columns for plain documents, with a null `declared` language and `source` as the `host`."""
    declared_language = lit(None).cast("string").alias("declared")
    return documents.select(
        "doc_id",
        document_key().alias("doc_key"),
        "text",
        declared_language,
        col("source").alias("host"),
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    id_columns: Sequence[str],
    min_confidence: float = MIN_CONFIDENCE,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Return each row's id columns, `language`, `confidence`, `text_language` (the text-only prediction) and `kept`.

    `kept` is true if the predicted language is known to the model and its confidence is at least `min_confidence`.
    """
    language_count = len(model.languages)
    host = regexp_replace(lower("host"), r"\.$", "")
    host_levels = {
        level: nullif(regexp_extract(host, pattern, 1), lit(""))
        for level, pattern in _HOST_LEVEL_PATTERNS.items()
    }
    df = evidence.select(
        struct(*id_columns).alias("ids"),
        "text",
        language_code("declared").alias("declared"),
        "host",
    )
    df = materialize_to_parquet(
        _with_softmax(
            model.with_likelihoods(df.withColumns(host_levels)),
            "likelihoods",
            "by_text",
        )
    )

    language_by_tld = {
        tld: language for language, tlds in COUNTRY_TLDS.items() for tld in tlds.split()
    }
    tld_language = collection_literal(language_by_tld, "map<string, string>")[
        col("suffix")
    ]
    log_scores = zip_with(
        "likelihoods",
        "prior",
        lambda log_likelihood, prior: log_likelihood + log(prior),
    )
    for hint, reliability in (
        (col("declared"), weights.declaration),
        (tld_language, weights.suffix),
    ):
        log_scores = zip_with(
            log_scores,
            _hint_log_likelihoods(hint, reliability, model.languages),
            lambda a, b: a + b,
        )
    scored_df = _with_softmax(
        _with_priors(df, language_count, weights.smoothing).withColumn(
            "fused", log_scores
        ),
        "fused",
        "posterior",
    )

    def predict_language(probability_column: str) -> Column:
        language = lit(model.languages)[
            array_position(probability_column, array_max(probability_column)).cast(
                "int"
            )
            - 1
        ]
        return when(col("n_trigrams") > 0, language).otherwise(UNDETERMINED)

    confidence = when(col("n_trigrams") > 0, array_max("posterior")).otherwise(0.0)
    predictions = {
        "language": predict_language("posterior"),
        "confidence": confidence,
        "text_language": predict_language("by_text"),
    }
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return scored_df.withColumns(predictions).select(
        "ids.*", *predictions, is_accepted.alias("kept")
    )


def _with_softmax(df: DataFrame, logits_column: str, output_column: str) -> DataFrame:
    """Add `output_column` with the softmax of the array in `logits_column`."""
    max_df = df.withColumn("_top", array_max(logits_column))
    exp_df = max_df.withColumn(
        output_column, transform(logits_column, lambda value: exp(value - col("_top")))
    )
    sum_df = exp_df.withColumn(
        "_sum", aggregate(output_column, lit(0.0), lambda acc, value: acc + value)
    )
    return sum_df.withColumn(
        output_column, transform(output_column, lambda value: value / col("_sum"))
    ).drop("_top", "_sum")


def _hint_log_likelihoods(
    hint: Column, reliability: float, languages: list[str]
) -> Column:
    """Return the log-likelihood of a hint under each language. Hints unknown to the model map to `UNDETERMINED`."""
    hinted_language = when(hint.isin(languages), hint).when(
        hint.isNotNull(), UNDETERMINED
    )
    mismatch_probability = (1 - reliability) / max(len(languages) - 1, 1)
    return transform(
        lit(languages),
        lambda language: log(
            when(hinted_language == language, reliability).otherwise(
                mismatch_probability
            )
        ),
    )


def _with_priors(df: DataFrame, language_count: int, smoothing: float) -> DataFrame:
    """Add a leave-one-out `prior` from text probabilities (soft votes) summed by host, domain, TLD and corpus."""
    # Cast votes to decimal so the sums do not depend on aggregation order.
    vote = transform(
        "by_text",
        lambda probability: when(col("n_trigrams") > 0, probability).otherwise(0),
    )
    df = df.withColumn("vote", vote.cast("array<decimal(8, 6)>"))
    vote_sums = array(*(F.sum(col("vote")[index]) for index in range(language_count)))
    host_totals = materialize_to_parquet(
        df.groupBy(*_HOST_LEVEL_PATTERNS).agg(
            vote_sums.alias("vote"), count("*").alias("records")
        )
    )
    (corpus_totals,) = host_totals.agg(vote_sums).first()

    vote_lookup = host_totals.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        level_totals = host_totals.groupBy(level).agg(
            vote_sums.alias(f"{level}_votes"), count("*").alias("hosts")
        )
        vote_lookup = materialize_to_parquet(
            hot_key_lookup_join(vote_lookup, level_totals, [level], "hosts").drop(level)
        )
    df = hot_key_lookup_join(df, vote_lookup, ["host"], "records")
    df = df.withColumn("prior", array_repeat(lit(1 / language_count), language_count))
    level_vote_columns = (
        when(col(level).isNotNull(), col(f"{level}_votes"))
        for level in _HOST_LEVEL_PATTERNS
    )
    for level_votes in (
        lit([float(total or 0) for total in corpus_totals]),
        *level_vote_columns,
    ):
        other_votes = zip_with(
            level_votes,
            "vote",
            lambda total, own_vote: total.cast("double") - own_vote.cast("double"),
        )
        df = df.withColumn(
            "_weight",
            aggregate(
                other_votes, lit(float(smoothing)), lambda acc, value: acc + value
            ),
        )
        smoothed_prior = zip_with(
            other_votes,
            "prior",
            lambda votes, parent_prior: (votes + smoothing * parent_prior)
            / col("_weight"),
        )
        df = df.withColumn("prior", coalesce(smoothed_prior, "prior"))
    return df

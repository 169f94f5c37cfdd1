"""License scanning using ordered signature rules.

A keyword prefilter selects candidate signatures for each text, and only those patterns are evaluated. Each match is an
interval of word positions. A match contained in another is suppressed, so "GNU Lesser General Public License" is not
also reported as the GPL. For partial overlaps, the lower-priority match is suppressed. Ties between identical intervals
are broken by priority, then by signature order.

Null or empty text has no words and no detections. Every input row produces one output row, even if its ID is null or
duplicated. Other input columns are ignored, and empty input produces empty output.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from coverbook.functions.columns import named_struct
from coverbook.llm.expressions import (
    ascii_lower,
    strip_punctuation,
    extract_words,
    collection_literal,
)
from coverbook.llm.license_signatures import SIGNATURES, SignatureType, Signature
from coverbook.llm.tables import materialize_to_parquet
from coverbook.operators.costly import prevent_inlining
from coverbook.operators.running import rows_before_current, rows_through_current

# Normalised text contains no punctuation, so this character is a safe match delimiter.
_MATCH_DELIMITER = ";"


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, `labels` and `score` for each document.

    Each detection has zero-based `first_word` and `last_word` positions, a `signature` index, a `label`, a `score` from
    0 to 1, and a `suppressed` flag. The document's `labels` and `score` are the distinct labels and maximum score of
    its unsuppressed detections. The score is 0 if there are no detections.
    """
    scanned = materialize_to_parquet(
        _match_signatures(documents, signatures).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    detection_struct = struct(
        "first_word", "last_word", "signature", "label", "score", "suppressed"
    )
    resolved = _resolve_overlaps(_extract_match_intervals(scanned, signatures))
    detections_by_row = resolved.groupBy("row").agg(
        sort_array(collect_list(detection_struct)).alias("detections")
    )
    with_detections = scanned.join(detections_by_row, "row", "left").withColumn(
        "detections", coalesce("detections", array())
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return with_detections.select(
        "doc_id",
        "n_words",
        "detections",
        sort_array(array_distinct(unsuppressed["label"])).alias("labels"),
        coalesce(array_max(unsuppressed["score"]), lit(0.0)).alias("score"),
    )


def _match_signatures(
    documents: DataFrame, signatures: Sequence[Signature]
) -> DataFrame:
    """Return word counts of the alternating unmatched and matched segments (`stretches`) per matching signature."""
    keyword_index = defaultdict(list)
    for signature_id, signature in enumerate(signatures):
        for keyword in signature.keywords:
            keyword_index[keyword].append(signature_id)
    patterns = collection_literal(
        [f" (?:{signature.pattern})(?= )" for signature in signatures], "array<string>"
    )

    # Unicode lowercasing is fast and misses no keywords. Exact normalisation runs only on rows with candidates.
    tokenized = documents.select(
        "doc_id", "text", extract_words(lower("text")).alias("words")
    )
    keywords = array_intersect(
        "words", collection_literal(list(keyword_index), "array<string>")
    )
    candidate_ids = flatten(
        transform(
            keywords,
            lambda keyword: collection_literal(
                keyword_index, "map<string, array<int>>"
            )[keyword],
        )
    )
    with_candidates = tokenized.select(
        "doc_id",
        "text",
        size("words").cast("bigint").alias("n_words"),
        array_distinct(candidate_ids).alias("opened"),
    )
    normalised_text = strip_punctuation(ascii_lower(col("text")))
    normalised = with_candidates.withColumn(
        "spaced", prevent_inlining(when(size("opened") > 0, normalised_text))
    )

    def split_on_matches(signature_id: Column) -> Column:
        delimited_text = regexp_replace(
            "spaced",
            patterns[signature_id],
            lit(f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}"),
        )
        return named_struct(
            signature=signature_id, stretches=split(delimited_text, _MATCH_DELIMITER)
        )

    def count_segment_words(match: Column) -> Column:
        word_counts = transform(
            match["stretches"], lambda segment: regexp_count(segment, lit(" "))
        )
        return match.withField("stretches", word_counts)

    def find_matches(signature_id: Column) -> Column:
        return transform(
            F.filter(
                array(split_on_matches(signature_id)),
                lambda match: size(match["stretches"]) > 1,
            ),
            count_segment_words,
        )

    return normalised.select(
        "doc_id", "n_words", flatten(transform("opened", find_matches)).alias("matches")
    )


def _extract_match_intervals(
    scanned: DataFrame, signatures: Sequence[Signature]
) -> DataFrame:
    signature_metadata = collection_literal(
        [
            {
                "label": rule.label,
                "priority": rule.evidence.value,
                "score": rule.evidence.score,
            }
            for rule in signatures
        ],
        "array<struct<label string, priority int, score double>>",
    )
    matches = scanned.select("row", inline("matches")).repartition("row")
    segments = matches.select(
        "row", "signature", posexplode("stretches").alias("stretch", "words")
    )
    cumulative_words = F.sum("words").over(
        rows_through_current(Window.partitionBy("row", "signature").orderBy("stretch"))
    )
    intervals = segments.withColumns(
        {
            "first_word": cumulative_words - col("words"),
            "last_word": cumulative_words - 1,
        }
    )
    match_intervals = intervals.where(col("stretch") % 2 == 1).withColumn(
        "rule", signature_metadata[col("signature")]
    )
    return match_intervals.select(
        "row", "signature", "first_word", "last_word", "rule.*"
    )


def _resolve_overlaps(intervals: DataFrame) -> DataFrame:
    """Add a `suppressed` flag using forward and backward window passes per document, avoiding a self-join."""
    first_word = col("first_word")
    last_word = col("last_word")
    priority = col("priority")
    document_window = Window.partitionBy("row")
    preceding_window = rows_before_current(
        document_window.orderBy(
            first_word, last_word.desc(), priority.desc(), "signature"
        )
    )
    following_window = rows_before_current(document_window.orderBy(first_word.desc()))
    flagged = intervals.withColumn(
        "contained",
        coalesce(F.max(last_word).over(preceding_window) >= last_word, lit(False)),
    )
    is_suppressed = col("contained")
    for level in sorted(SignatureType)[1:]:
        can_suppress = ~col("contained") & (priority == level.value)
        overlaps_preceding = (
            F.max(when(can_suppress, last_word)).over(preceding_window) >= first_word
        )
        overlaps_following = (
            F.min(when(can_suppress, first_word)).over(following_window) <= last_word
        )
        is_suppressed |= (priority < level.value) & coalesce(
            overlaps_preceding | overlaps_following, lit(False)
        )
    return flagged.withColumn("suppressed", is_suppressed)

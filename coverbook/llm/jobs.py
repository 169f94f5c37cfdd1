"""Jobs that process the corpus tables in an input directory. Each is also a `python -m coverbook.llm` command."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    lit,
    sha2,
    size,
)

from coverbook.llm import (
    backoff,
    chat,
    decontamination,
    jaccard,
    language,
    mixing,
    quality,
    sharding,
)
from coverbook.llm.expressions import array_join_distinct, null_to_empty
from coverbook.llm.license_signatures import BASE_SIGNATURES
from coverbook.llm.licenses import scan_licenses
from coverbook.llm.tables import outcome, read_table, materialize_to_parquet
from coverbook.llm.text_model import SAMPLE_PER_LANGUAGE, fit_text_model
from coverbook.llm.token_files import count_tokens
from coverbook.operators.joins import union_all
from coverbook.sources.workspace import new_run_folder


def language_model_scores(
    spark: SparkSession, input_dir: str, order: int = backoff.NGRAM_ORDER
) -> DataFrame:
    """Score each document with Stupid Backoff, using leave-one-out n-gram counts."""
    return outcome(
        spark,
        lambda: backoff.score_leave_one_out(
            read_table(spark, input_dir, "documents"), order
        ),
    )


def document_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shard_count: int = sharding.SHARD_COUNT,
) -> DataFrame:
    """Partition documents into shards of roughly equal byte size, keeping identical texts in the same shard.

    `slot` is a document's position in its shard. The slot map is stored under `output_dir`, and later runs with the
    same directory update it incrementally instead of rebuilding it. Null text has no bytes, so its checksum is 0.
    """
    documents = read_table(spark, input_dir, "documents")
    slot_map_store = sharding.SlotMapStore(
        spark, f"{output_dir or new_run_folder(spark)}/slot_maps"
    )
    slot_map = slot_map_store.advance(documents, shard_count, key="text")
    documents_with_checksum = documents.withColumn(
        "text_crc32", crc32(null_to_empty("text").cast("binary"))
    )
    return sharding.assign_shards(documents_with_checksum, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def document_quality(
    spark: SparkSession,
    input_dir: str,
    ledger_dir: str | None = None,
    policy: int = quality.LATEST_POLICY,
) -> DataFrame:
    """Write each document's quality metrics and failed rules to `ledger_dir`, then apply the given policy version."""
    metrics = quality.write_quality_metrics(
        read_table(spark, input_dir, "documents"), ledger_dir
    )
    base_failed = ~quality.POLICIES[quality.BASE_POLICY].keeps(col("failed"))
    return quality.apply_policy(metrics, policy).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        col("failed").alias("failure_bits"),
        array_join("failed_rules", ",").alias("failed_rules"),
        "policy_version",
    )


def quality_ablations(
    spark: SparkSession, ledger_dir: str, policy: int = quality.LATEST_POLICY
) -> DataFrame:
    """Use stored quality metrics to report what a policy would keep with each rule disabled in turn."""
    return quality.compute_rule_ablations(
        spark.read.parquet(ledger_dir), quality.POLICIES[policy]
    )


def source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: Sequence[float] = mixing.SOURCE_WEIGHTS,
    budget: float = mixing.BUDGET_FACTOR,
    most_repeats: float = mixing.MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Resample the sources to their target weights and report the number of words sampled from each document."""
    documents = read_table(spark, input_dir, "documents")
    sampling_rates = mixing.compute_sampling_rates(
        documents,
        mixing.assign_round_robin_weights(documents, weights),
        budget,
        most_repeats,
        seed,
    )
    sampled_word_count = col("size") * col("copies")
    sampled_documents = mixing.sample_copy_counts(documents, sampling_rates)
    return sampled_documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count.alias("taken"),
        "source",
        "copies",
    )


def benchmark_contamination(
    spark: SparkSession,
    input_dir: str,
    window_words: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and identify the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )

    def detect_contamination() -> DataFrame:
        index = decontamination.build_index(documents)
        matches = materialize_to_parquet(
            decontamination.find_matches(index, benchmark, window_words)
        )
        return decontamination.compute_contamination(documents, index, matches)

    return outcome(spark, detect_contamination).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def languages(
    spark: SparkSession,
    input_dir: str,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    least_confidence: float = language.MIN_CONFIDENCE,
) -> DataFrame:
    """Identify the language of every document and web page. Each output row has either a `doc_id` or a `page_id`.

    The text model is fitted on a sample of the labeled documents. A document's own label is not used as evidence when
    classifying it.
    """
    documents, pages = (
        read_table(spark, input_dir, name) for name in ("documents", "pages")
    )
    evidence = union_all(
        [
            language.extract_document_evidence(documents),
            language.extract_page_evidence(pages),
        ]
    )
    model = fit_text_model(documents, sample_per_language)
    return language.identify_languages(
        evidence, model, ["doc_id", "page_id"], least_confidence
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. The three base signatures count even when suppressed."""
    base_detections = F.filter(
        "detections", lambda detection: detection["signature"] < len(BASE_SIGNATURES)
    )
    scanned_documents = scan_licenses(
        read_table(spark, input_dir, "documents")
    ).withColumn("base", base_detections)
    return scanned_documents.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join_distinct(col("base.label")).alias("base_labels"),
        array_join_distinct(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def near_duplicates(
    spark: SparkSession,
    input_dir: str,
    threshold: float = jaccard.SIMILARITY_THRESHOLD,
    shingle_words: int = jaccard.SHINGLE_WORDS,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by the Jaccard similarity of their shingles.

    `count_links` adds each document's match count, which requires comparing all near-duplicate pairs in a cluster.
    """
    documents = read_table(spark, input_dir, "documents")
    compute_result = (
        jaccard.JaccardJoin.link_counts
        if count_links
        else jaccard.JaccardJoin.components
    )
    return outcome(
        spark,
        lambda: compute_result(
            jaccard.JaccardJoin(documents, threshold, shingle_words)
        ),
    )


def token_file_counts(
    spark: SparkSession, token_dir: str, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Count the tokens per document in flat token files, where `separator` is the end-of-document token."""
    return count_tokens(spark, token_dir, separator, dtype)


def formatted_conversations(
    spark: SparkSession, input_dir: str, turns_per_example: int = 256
) -> DataFrame:
    """Format conversations as training examples with a loss mask, splitting long ones into multiple examples."""
    turns = chat.with_text_parts(read_table(spark, input_dir, "conversations"))
    return chat.format_conversations(turns, turns_per_example=turns_per_example)

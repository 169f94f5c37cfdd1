"""Build training shards from raw documents: filter by language, deduplicate, decontaminate, mix sources and shard.

    python corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage's output is materialized to Parquet, so losing an executor recomputes at most part of one stage. All stages
except the last preserve their input columns. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverbook.llm import decontamination, jaccard, language, mixing, sharding
from coverbook.llm.tables import outcome, read_table, materialize_to_parquet, without
from coverbook.llm.text_model import fit_text_model
from coverbook.session import build_session
from coverbook.sources.workspace import new_run_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages. Drops null and empty text."""
    model = fit_text_model(read_table(spark, sf_dir, "documents"))
    evidence = language.extract_document_evidence(docs)
    predictions = outcome(
        spark,
        lambda: language.identify_languages(evidence, model, ["doc_id", "doc_key"]),
    )
    return without(docs, predictions.where(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Rows with no words or no id are not clustered."""
    return jaccard.deduplicate_by_component(
        docs, outcome(spark, lambda: jaccard.JaccardJoin(docs).components())
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text shares a word 10-gram with a benchmark item, or contains a shorter item in full."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    matches = outcome(
        spark,
        lambda: decontamination.find_matches(
            decontamination.build_index(docs), benchmark
        ),
    )
    return without(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Repeated documents keep their id."""
    return mixing.mix_corpus(
        docs,
        mixing.compute_sampling_rates(docs, mixing.assign_round_robin_weights(docs)),
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `position` within it, roughly balancing the shards by size in bytes."""
    slot_map_store = sharding.SlotMapStore(spark, f"{new_run_folder(spark)}/slot_maps")
    return sharding.assign_shards(
        docs, slot_map_store.advance(docs, sharding.SHARD_COUNT)
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain the `benchmark` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir")
    parser.add_argument(
        "output_dir", help="a new folder, which gets one folder per shard"
    )
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.input_dir), args.output_dir)


if __name__ == "__main__":
    main()

"""Helpers for reading corpus tables, materializing intermediate tables and handling passthrough columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from coverbook.operators.joins import broadcast_if_small, lookup_join
from coverbook.session import configured
from coverbook.sources.workspace import new_run_folder, scratch

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Parquet options for rows up to megabytes in size: small row groups bound reader memory and keep files splittable.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary": "false",
}

_MATERIALIZE_CONF = {
    # Otherwise, shuffle files stay on executor disks until the driver happens to run garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: they use off-heap memory in both the JVM and Python, and tasks rebatch them anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def materialize_to_parquet(
    df: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to a new `folder` (under the shared workspace by default) and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = folder or new_run_folder(spark)
    with configured(spark, _MATERIALIZE_CONF):
        df.write.options(compression="zstd", **(options or {})).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def outcome(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    folder = new_run_folder(spark)
    with scratch(spark):
        return materialize_to_parquet(compute(), folder, options)


def document_key() -> Column:
    """Hash `doc_id` and `text` into a key that also distinguishes different texts with a null or duplicate id."""
    return xxhash64(col("doc_id").cast("bigint"), col("doc_id").isNull(), "text")


def stash_passthrough_columns(
    df: DataFrame, *required_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Give all columns except `required_cols` temporary aliases to avoid name collisions with working columns.

    Also returns `restore_columns(result_df, *added_cols)`, which selects the original columns followed by
    `added_cols`. An added column replaces an original column of the same name.
    """
    original_names = {
        name if name.lower() in required_cols else f"_input_{index}": name
        for index, name in enumerate(df.columns)
    }

    def restore_columns(result_df: DataFrame, *added_cols: str) -> DataFrame:
        original_cols = (
            col(alias).alias(name)
            for alias, name in original_names.items()
            if name.lower() not in added_cols
        )
        return result_df.select(*original_cols, *added_cols)

    return df.toDF(*original_names), restore_columns


def without(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join `documents` against `rejected_df` on `doc_id` and `doc_key`, preserving all input columns."""
    join_keys = ["doc_id", "doc_key"]
    df, restore_columns = stash_passthrough_columns(documents, "doc_id", "text")
    rejected_keys = broadcast_if_small(
        materialize_to_parquet(rejected_df.select(*join_keys).distinct())
    )
    return restore_columns(
        lookup_join(
            df.withColumn("doc_key", document_key()),
            rejected_keys,
            join_keys,
            "left_anti",
        )
    )
